from strata.operators.frames import spread
from strata.sources.store import Warehouse


def test_replace_keeps_earlier_snapshots_and_reads_latest(spark):
    wh = Warehouse.fresh(spark, "test-store")
    first = wh.replace(spark.range(3), "s.t")
    wh.replace(spark.range(5), "s.t")
    assert wh.read("s.t").count() == 5
    assert first.count() == 3  # the earlier snapshot is still there
    assert wh.exists("s.t") and not wh.exists("s.missing")


def test_append_only_tables_gain_rows(spark):
    wh = Warehouse.fresh(spark, "test-store-append")
    wh.append(spark.range(2), "s.a")
    wh.append(spark.range(3), "s.a")
    assert wh.read("s.a").count() == 5


def test_recreated_tables_begin_empty(spark):
    wh = Warehouse.fresh(spark, "test-store-recreate")
    wh.append(spark.range(2), "s.a")
    wh.replace(spark.range(4), "s.b")
    wh.recreate("s.a")
    assert not wh.exists("s.a") and wh.read("s.b").count() == 4
    wh.append(spark.range(3), "s.a")
    assert Warehouse(spark, wh.root).read("s.a").count() == 3


def test_spread_only_widens_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 100, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(0, 100, numPartitions=cores * 2)
    assert spread(wide).rdd.getNumPartitions() == cores * 2
