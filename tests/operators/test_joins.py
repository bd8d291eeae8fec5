import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from tests.support import (
    assert_same_frames,
    execute_and_get_plan,
    max_partition_fraction,
)
from tillworks.operators.joins import (
    ROWS_PER_TASK_SETTING,
    join_group_aggregates,
    balanced_join,
    deduplicate_by_key,
    fits_broadcast,
    hinted_join,
    lookup_join,
    split_by_key_size,
)
from tillworks.session import session_settings


def create_keyed_df(spark, num_rows, key_sql, id_col):
    return spark.range(num_rows, numPartitions=6).select(
        expr(key_sql).alias("key"), col("id").alias(id_col)
    )


@pytest.fixture
def left(spark):
    """Return a skewed DataFrame with hot keys 1 (matched), -1 (unmatched) and null."""
    return create_keyed_df(
        spark,
        9000,
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN -1 WHEN 2 THEN id END",
        "left_id",
    )


@pytest.fixture
def right(spark):
    """Return a skewed DataFrame with hot keys 2 (one matching row) and -2 (unmatched)."""
    return create_keyed_df(
        spark,
        9000,
        "CASE id % 3 WHEN 0 THEN 2 WHEN 2 THEN -2 ELSE nullif(id, 4) END",
        "right_id",
    )


@pytest.fixture
def lookup(spark):
    return create_keyed_df(spark, 500, "nullif(id, 0)", "right_id")


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_matches_plain_join(cluster_plans, left, right, how):
    joined_df = balanced_join(left, right, "key", how)
    assert "_left_salt" in execute_and_get_plan(joined_df)
    assert_same_frames(joined_df, left.join(right, "key", how))


def test_hot_key_on_both_sides_emits_each_pair_once(spark, cluster_plans):
    left_df, right_df = (
        create_keyed_df(spark, 1500, "if(id < 1000, 0, id)", id_col)
        for id_col in ("left_id", "right_id")
    )
    joined_df = balanced_join(left_df, right_df, "key", "full")
    assert joined_df.count() == joined_df.distinct().count() == 1000 * 1000 + 500
    assert max_partition_fraction(joined_df) < 0.25


def test_duplicates_in_few_salt_buckets_produce_no_spurious_unmatched_rows(
    spark, cluster_plans, lookup
):
    duplicates_df = create_keyed_df(spark, 5000, "1L", "left_id").withColumn(
        "left_id", lit(0)
    )
    assert_same_frames(
        balanced_join(duplicates_df, lookup, "key", "full"),
        duplicates_df.join(lookup, "key", "full"),
    )


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_lookup_join_matches_plain_join(cluster_plans, left, lookup, how):
    assert_same_frames(
        lookup_join(left, lookup, "key", how), left.join(lookup, "key", how)
    )


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_hot_key_only_in_keys_like_does_not_change_result(
    cluster_plans, left, lookup, how
):
    df = left.filter("key <> 1")
    assert_same_frames(
        lookup_join(df, lookup, "key", how, keys_like=left), df.join(lookup, "key", how)
    )


def test_hot_key_is_spread_across_partitions(spark, cluster_plans, lookup):
    skewed_df = create_keyed_df(spark, 60_000, "if(id % 3 = 0, 1, id % 500)", "left_id")
    assert max_partition_fraction(skewed_df.join(lookup, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup_join(skewed_df, lookup, "key")) < 0.25


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_distinct_join_matches_plain_join_on_deduplicated_input(
    spark, left, lookup, how
):
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "1500"}):
        joined_df = lookup_join(
            left.union(left), lookup, "key", how, distinct_by="left_id"
        )
    assert_same_frames(joined_df, left.join(lookup, "key", how))


@pytest.mark.parametrize(
    ("key_sql", "row_sql", "shuffles"),
    [
        ("id % 499 + 1", "id", 2),
        ("if(id % 2 = 0, 1, id % 499 + 1)", "id", 3),
        ("if(id % 2 = 0, 1, id % 499 + 1)", "if(id % 2 = 0, 0, id)", 3),
    ],
    ids=["even keys", "hot key", "much repeated row"],
)
def test_distinct_join_scales_partitions_with_row_count(
    spark, lookup, key_sql, row_sql, shuffles
):
    df = create_keyed_df(spark, 60_000, key_sql, "id").withColumn("id", expr(row_sql))
    with session_settings(
        spark, {ROWS_PER_TASK_SETTING: "3000", "spark.sql.shuffle.partitions": "1"}
    ):
        joined_df = lookup_join(df, lookup, "key", distinct_by="id")
        assert max_partition_fraction(joined_df) < 0.125
        assert (
            execute_and_get_plan(joined_df).count("Exchange hashpartitioning")
            == shuffles
        )


@pytest.mark.parametrize(
    ("key_sql", "shuffles"),
    [("id % 20000", 1), ("if(id % 2 = 0, 0, id)", 2), ("if(id % 2 = 0, null, id)", 2)],
    ids=["few copies", "much repeated row", "null key"],
)
def test_deduplication_runs_only_in_partitions_sized_by_row_count(
    spark, key_sql, shuffles
):
    df = create_keyed_df(spark, 30_000, key_sql, "id").withColumn("id", col("key") * 2)
    with session_settings(
        spark, {ROWS_PER_TASK_SETTING: "3000", "spark.sql.shuffle.partitions": "1"}
    ):
        deduplicated_df = deduplicate_by_key(df, "key")
        assert_same_frames(deduplicated_df, df.distinct())
        assert max_partition_fraction(deduplicated_df) < 0.125
        stages = execute_and_get_plan(deduplicated_df).split(
            "Exchange hashpartitioning"
        )
    assert len(stages) == shuffles + 1
    assert "Aggregate" not in stages[-1]


def test_uniform_keys_are_not_salted(spark, cluster_plans, lookup):
    assert "salt" not in execute_and_get_plan(
        lookup_join(create_keyed_df(spark, 20_000, "id", "left_id"), lookup, "key")
    )


def test_broadcast_respects_size_threshold(spark, left, lookup):
    assert fits_broadcast(lookup)
    assert "Exchange hashpartitioning" not in execute_and_get_plan(
        lookup_join(left, lookup, "key")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert not fits_broadcast(lookup)
        assert "SortMergeJoin" in execute_and_get_plan(
            hinted_join(left, lookup, "key", "left", "broadcast")
        )


def test_exploded_rows_are_not_broadcast_based_on_source_size(spark):
    exploded_df = spark.range(2).select(
        explode(sequence("id", lit(50_000))).alias("key")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "BroadcastHashJoin" not in execute_and_get_plan(
            lookup_join(
                exploded_df, create_keyed_df(spark, 9000, "id", "n"), "key", "inner"
            )
        )


def test_split_by_key_size_at_threshold_boundary(spark, cluster_plans):
    df = create_keyed_df(spark, 100, "floor(sqrt(id))", "n")
    small_df, large_df = split_by_key_size(df, "key", 9)
    assert_same_frames(small_df, df.filter("key <= 4"))
    assert_same_frames(
        large_df, df.filter("key > 4").withColumn("key_size", 2 * col("key") + 1)
    )


@pytest.mark.parametrize(
    ("strategy", "how", "node"),
    [
        ("broadcast", "left", "BroadcastHashJoin"),
        ("shuffle_hash", "inner", "ShuffledHashJoin"),
        ("shuffle_hash", "full", "ShuffledHashJoin"),
        ("merge", "full", "SortMergeJoin"),
    ],
)
def test_join_hint_changes_plan_but_not_result(left, lookup, strategy, how, node):
    joined_df = hinted_join(left, lookup, "key", how, strategy)
    assert node in execute_and_get_plan(joined_df)
    assert_same_frames(joined_df, left.join(lookup, "key", how))


def test_join_group_aggregates_matches_window_including_null_keys(cluster_plans, left):
    df = left.withColumn("kind", when(col("left_id") > 10, "late"))
    totals_df = df.groupBy("key", "kind").agg(F.sum("left_id").alias("total"))
    expected_df = df.withColumn(
        "total", F.sum("left_id").over(Window.partitionBy("key", "kind"))
    )
    assert_same_frames(
        join_group_aggregates(df, totals_df, ["key", "kind"]), expected_df
    )


def test_rejects_unsupported_join_types_and_strategies(left, lookup):
    for join_fn in (balanced_join, lookup_join):
        with pytest.raises(ValueError, match="cross"):
            join_fn(left, lookup, "key", "cross")
    with pytest.raises(ValueError, match="nested_loop"):
        hinted_join(left, lookup, "key", "inner", "nested_loop")
