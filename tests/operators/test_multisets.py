import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tests.support import (
    assert_same_frames,
    assert_same_rows,
    create_df,
    max_partition_fraction,
)
from tillworks.operators.multisets import (
    append,
    append_by_position,
    except_all,
    intersect_all,
    repeat_rows,
    subtract,
)


@pytest.fixture
def left(spark):
    return create_df(
        spark,
        [("a", 1)] * 3 + [(None, 2)] * 2 + [("", 2), ("c", None), ("c", None)],
        "x string, y int",
    )


@pytest.fixture
def right(spark):
    return create_df(
        spark, [(1, "a")] + [(2, None)] * 4 + [(9, "z")], "y int, x string"
    )


def test_set_operations_resolve_columns_by_name_and_match_spark(left, right):
    assert_same_frames(
        intersect_all(left, right), left.intersectAll(right.select("x", "y"))
    )
    assert_same_frames(except_all(left, right), left.exceptAll(right.select("x", "y")))
    assert_same_frames(append(left, right), left.unionAll(right.select("x", "y")))


def test_subtract_preserves_left_side_duplicates(left, right):
    assert_same_rows(
        subtract(left, right).collect(), [("", 2), ("c", None), ("c", None)]
    )


def test_append_by_position_rejects_swapped_columns(left, right):
    assert append_by_position(left, left.toDF("other", "names")).count() == 16
    with pytest.raises(ValueError, match="differ by position"):
        append_by_position(left, right)


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts = [(0, 0), (1, -1), (2, 1), (3, 10_000), (4, 10_001), (5, 1_000_000)]
    repeated_df = repeat_rows(
        create_df(spark, counts, "id int, copies bigint"), col("copies")
    )
    assert_same_rows(repeated_df.groupBy("id").count().collect(), counts[2:])
    copy_stats_df = repeated_df.groupBy("id").agg(
        count_distinct("copy_no"), F.min("copy_no"), F.max("copy_no")
    )
    assert_same_rows(
        copy_stats_df.collect(),
        [(key, copies, 0, copies - 1) for key, copies in counts[2:]],
    )
    assert max_partition_fraction(repeated_df) < 0.25
