from tests.support import assert_same_frames
from tillworks.operators.layout import compact_partitions, partition_sizes


def test_predicted_partition_sizes_match_repartition(spark):
    df = spark.range(1000).selectExpr("nullif(id % 37, 0) AS key")
    assert_same_frames(
        partition_sizes(df, 5, "key"), partition_sizes(df.repartition(5, "key"))
    )


def test_compacting_without_a_shuffle_never_adds_partitions(spark):
    df = spark.range(1000, numPartitions=2)
    assert partition_sizes(compact_partitions(df, 5, shuffle=False)).count() == 2
    assert partition_sizes(compact_partitions(df, 1, shuffle=False)).count() == 1
    assert [
        partition.row_count
        for partition in partition_sizes(compact_partitions(df, 5)).collect()
    ] == [200] * 5
