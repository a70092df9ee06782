from strata.session import TARGET_PARTITION_BYTES, sized_conf


def test_sized_conf_scales_with_input():
    small = sized_conf(10 * 1024 * 1024, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    huge = sized_conf(100 * 1024**4, cores=8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // TARGET_PARTITION_BYTES
    assert huge["spark.sql.files.maxPartitionBytes"] == str(TARGET_PARTITION_BYTES)
