from knotwork.operators.neighbors import degree_by_type
from knotwork.plans.partitions import small_tasks
from knotwork.session import default_setting
from tests.support import rows


def test_degrees_by_type_are_counted_in_small_tasks(large_star):
    counts = degree_by_type(large_star)
    leaf_degrees = [(leaf, "entity", 0, 1, 1) for leaf in range(1, 2001)]
    assert rows(counts) == [(0, "entity", 2000, 0, 2000), *leaf_degrees]
    assert counts.rdd.getNumPartitions() > 1


def test_small_tasks_only_lowers_size_settings_and_restores_them(spark):
    partition_size_key = "spark.sql.files.maxPartitionBytes"
    skew_threshold_key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    with default_setting(spark, partition_size_key, "1MB"):
        original_conf = spark.conf.getAll
        with small_tasks(spark):
            assert (
                spark.conf.get(partition_size_key),
                spark.conf.get(skew_threshold_key),
            ) == ("1MB", str(8 * 2**20))
        assert spark.conf.getAll == original_conf
