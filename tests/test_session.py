from closebooks.session import cluster_settings


def test_cluster_settings_bound_tasks_and_broadcast():
    tib = 1024 ** 4
    big = cluster_settings(100 * tib, 8000)
    # A task's share stays the same however large the input.
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * tib // (256 * 1024 ** 2)
    assert int(big["spark.sql.files.maxPartitionBytes"]) == 256 * 1024 ** 2
    assert int(big["spark.sql.autoBroadcastJoinThreshold"]) == 64 * 1024 ** 2
    small = cluster_settings(10 ** 6, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    mid = cluster_settings(10 * 1024 ** 3, 8)
    assert int(mid["spark.sql.shuffle.partitions"]) == 40
    assert (int(mid["spark.sql.adaptive.advisoryPartitionSizeInBytes"])
            < int(mid["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"]))
