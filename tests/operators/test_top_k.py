import pytest
from pyspark.sql.functions import desc

from tests.support import assert_same_rows, execute_and_get_plan, create_df
from tillworks.operators.top_k import get_latest_per_key, get_top_k, get_top_k_per_group


@pytest.fixture
def rows(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "id", "nullif(id % 2, 0) AS team"
    )


def test_top_k_avoids_full_sort(rows):
    top_df = get_top_k(rows, [desc("id")], 2)
    assert_same_rows(top_df.collect(), [(1, 99, 1), (2, 98, None)])
    assert "TakeOrderedAndProject" in execute_and_get_plan(top_df)


def test_top_k_per_group_applies_limit_before_shuffle(rows):
    top_df = get_top_k_per_group(rows, ["team"], [desc("id")], 2)
    assert_same_rows(
        top_df.collect(), [(99, 1, 1), (97, 1, 2), (98, None, 1), (96, None, 2)]
    )
    assert "row_number(), 2, Partial" in execute_and_get_plan(top_df)


def test_latest_per_key_ranks_nulls_lowest_and_breaks_ties(spark):
    versions = [(1, None, "z"), (1, 3, "a"), (1, 3, "b"), (None, None, "only")]
    latest_df = get_latest_per_key(
        create_df(spark, versions, "key int, version int, text string"),
        ["key"],
        ["version"],
    )
    assert_same_rows(latest_df.collect(), [(1, 3, "b"), (None, None, "only")])
