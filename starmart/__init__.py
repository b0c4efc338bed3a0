"""starmart: star-schema building and reporting for vehicle registrations on Spark.

Subpackages:

* ``functions`` - column expressions for cleaning text, numbers and dates;
* ``operators`` - generic DataFrame operators (dense keys, key lookups,
  exact group quantiles, connected components);
* ``sources`` - reading and writing tables and CSV deliveries;
* ``plans`` - the registration star and the reports and audits built on it;
* ``streaming`` - incremental loads of delivery files with Structured Streaming.
"""
