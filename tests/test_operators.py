import contextlib
import io

from pyspark.sql import functions as F

from strata.operators.joins import sized_broadcast
from strata.operators.ranking import rank_descending, rows_below


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_within_its_bound(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(big.join(sized_broadcast(small, 10), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(sized_broadcast(small, 9), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_rows_below_matches_brute_force(spark):
    values = [5.0, 1.0, 1.0, None, 3.5, 5.0, 5.0, -2.0, 0.0, 3.5] * 7 + [100.0]
    df = spark.createDataFrame([(i, v, float(i % 4)) for i, v in enumerate(values)], "i long, v double, w double")
    for buckets in (1, 3, 64):
        got = {r.i: r.below for r in rows_below(df, "v", "below", buckets=buckets).collect()}
        for i, v in enumerate(values):
            want = None if v is None else sum(1 for x in values if x is not None and x < v)
            assert got[i] == want
    weighted = {r.i: r.below for r in rows_below(df, "v", "below", weight="w").collect()}
    for i, v in enumerate(values):
        if v is not None:
            assert weighted[i] == sum(float(j % 4) for j, x in enumerate(values) if x is not None and x < v)


def test_rank_descending_shares_ties(spark):
    df = spark.createDataFrame([(k, n) for k, n in [("a", 5), ("b", 9), ("c", 5), ("d", 1)]], "k string, n long")
    got = {r.k: r.rank for r in rank_descending(df, "n").collect()}
    assert got == {"b": 1, "a": 2, "c": 2, "d": 4}
    assert rank_descending(df, "n").filter(F.col("rank") <= 2).count() == 3
