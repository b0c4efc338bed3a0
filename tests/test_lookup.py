"""Key lookups: null matches null, several members repeat a row, no member gives a null key."""

from __future__ import annotations

import contextlib
import io

from starmart.operators.lookup import drop_unresolved, lookup_key


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_null_safe_lookup(spark):
    # Made-up fact rows and a dimension with a null member and a repeated code.
    facts = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, "z")], "id int, code string")
    dim = spark.createDataFrame([(10, "a"), (11, None), (12, "b"), (13, "b")], "k long, code string")
    got = sorted(tuple(r) for r in lookup_key(facts, dim, [("code", "code")], "k", dim_rows=4).collect())
    assert got == [(1, "a", 10), (2, None, 11), (3, "b", 12), (3, "b", 13), (4, "z", None)]
    resolved = drop_unresolved(lookup_key(facts, dim, [("code", "code")], "k"), ["k"])
    assert resolved.count() == 4


def test_broadcast_only_under_bound(spark):
    facts = spark.createDataFrame([(1, "a")], "id int, code string")
    dim = spark.createDataFrame([(10, "a")], "k long, code string")
    hinted = _plan(lookup_key(facts, dim, [("code", "code")], "k", dim_rows=1))
    unbounded = lookup_key(facts, dim, [("code", "code")], "k", dim_rows=10**9, broadcast_max_rows=5)
    assert "BroadcastHashJoin" in hinted
    assert "broadcast" not in str(unbounded._jdf.queryExecution().logical()).lower()
