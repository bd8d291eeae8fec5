import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    CLUSTER_PLAN_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    create_df,
)
from tests.tables import ORDERS, UPDATES
from tillworks.jobs import equivalent_sql
from tillworks.plans.changes.current_orders import CurrentOrders, order_upsert
from tillworks.session import session_settings
from tillworks.sources.tables import SCHEMAS, read_table


@pytest.fixture
def orders(spark, tmp_path):
    table = CurrentOrders.at(spark, str(tmp_path))
    table.start_from(create_df(spark, ORDERS, SCHEMAS["retail_orders"]))
    return table


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_PLAN_SETTINGS], ids=["small batches", "large batches"]
)
def test_merge_is_idempotent_and_order_independent(
    spark, awkward_dir, orders, settings
):
    shuffled = random.Random(11).sample(UPDATES, len(UPDATES))
    stale_updates = [update for update in UPDATES if update[0] in (2, 3, 5, 8)]
    with session_settings(spark, settings):
        for batch in (
            shuffled[:10],
            [],
            shuffled[10:20],
            shuffled[:10],
            shuffled[20:],
            stale_updates,
        ):
            orders.merge(create_df(spark, batch, SCHEMAS["order_updates"]))
    assert_matches_sql(orders.read(), equivalent_sql(order_upsert), awkward_dir)


def test_rerun_after_failed_merge_does_not_lose_or_duplicate_orders(
    spark, awkward_dir, tmp_path, orders
):
    updates_df = read_table(spark, awkward_dir, "order_updates")
    orders.merge(updates_df.filter("update_id < 5"))
    with pytest.raises(Exception, match="stopped midway"):
        orders.merge(
            updates_df.withColumn(
                "order_status", raise_error("stopped midway").cast("string")
            )
        )
    for _ in range(2):
        assert_matches_sql(
            order_upsert(spark, awkward_dir, str(tmp_path)),
            equivalent_sql(order_upsert),
            awkward_dir,
        )


def test_single_row_merge_writes_one_row_and_compaction_preserves_state(
    spark, tmp_path, orders
):
    files_before = set(list_data_files(tmp_path))
    orders.merge(create_df(spark, UPDATES[:1], SCHEMAS["order_updates"]))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(list_data_files(tmp_path)) - files_before
        )
        == 1
    )

    merged_rows = orders.read().collect()
    orders.compact()
    assert len(orders.table.current().parts) == 1
    orders.merge(create_df(spark, UPDATES[2:3], SCHEMAS["order_updates"]))
    assert_same_rows(orders.read().collect(), merged_rows)


def test_glob_characters_in_table_path_are_treated_literally(
    spark, awkward_dir, tmp_path
):
    result = order_upsert(spark, awkward_dir, str(tmp_path / "cur[2024]{a,b}*"))
    assert_matches_sql(result, equivalent_sql(order_upsert), awkward_dir)
