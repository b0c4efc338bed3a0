"""Jobs over the registration tables."""
