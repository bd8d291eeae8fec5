"""A persisted table of the current state of every order, maintained by upserting change records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from tillworks.operators.joins import fits_broadcast
from tillworks.operators.multisets import append
from tillworks.operators.top_k import get_latest_per_key
from tillworks.scratch import new_scratch_path
from tillworks.sources.snapshots import SnapshotTable
from tillworks.sources.tables import ORDER_COLUMNS, SCHEMAS, read_table

DELTAS_PER_COMPACTION = 200

_VERSION_COLUMNS = (
    "last_changed_at",
    "last_update_id",
    "order_date",
    "customer_id",
    "order_status",
)
_STORED_SCHEMA = f"{SCHEMAS['retail_orders']}, last_update_id bigint, row_origin string, last_changed_at timestamp_ntz"


class CurrentOrders:
    """One row per order, taken from its latest change record, or from the export if it has none.

    The table is merge-on-read: a base plus one delta per batch, so a merge writes only its own
    batch. Reads keep the record with the highest timestamp and update ID. Merges are therefore
    idempotent and order-independent, and an interrupted run can safely be retried.
    """

    def __init__(self, table: SnapshotTable):
        self.table = table

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "CurrentOrders":
        """Return the current orders table at `path`, which need not exist yet."""
        return cls(SnapshotTable(spark, path, _STORED_SCHEMA))

    def start_from(self, export: DataFrame) -> None:
        """Initialize the table from the deduplicated export, unless it already exists."""
        if self.table.version() < 0:
            self.table.commit(
                export.select(ORDER_COLUMNS)
                .distinct()
                .withColumn("last_update_id", lit(None).cast("bigint"))
                .withColumn("row_origin", lit("kept"))
                .withColumn("last_changed_at", lit(None).cast("timestamp_ntz"))
            )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of change records by committing the latest change per order as a delta."""
        if self.table.version() < 0:
            raise FileNotFoundError(
                f"there is no table of current orders in {self.table.path}"
            )
        changes = updates.withColumnsRenamed(
            {"update_id": "last_update_id", "changed_at": "last_changed_at"}
        )
        self.table.append(_get_latest_changes(changes).select("order_id", "change.*"))

    def compact(self, min_deltas: int = 1) -> None:
        """Rewrite the table as a new base to speed up reads, if it has at least `min_deltas` deltas."""
        if len(self.table.current().parts) > min_deltas:
            self.table.commit(self._resolved())

    def read(self) -> DataFrame:
        """Return the orders with their `last_update_id` and a `row_origin` of kept, updated or inserted."""
        return self._resolved().drop("last_changed_at")

    def _resolved(self) -> DataFrame:
        """Apply the deltas to the base. Unchanged orders are not shuffled if the changed IDs can be broadcast."""
        parts = self.table.current().parts
        base = self.table.read(parts[:1])
        if len(parts) <= 1:
            return base
        deltas = self.table.read(parts[1:])
        changed_ids = deltas.select("order_id")
        if not fits_broadcast(changed_ids):
            return _merge_changes(base, deltas)
        affected_orders = base.join(broadcast(changed_ids), "order_id", "left_semi")
        return append(
            base.join(broadcast(changed_ids), "order_id", "left_anti"),
            _merge_changes(affected_orders, deltas),
        )


def order_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact_at: int = DELTAS_PER_COMPACTION,
) -> DataFrame:
    """Upsert the change records into the current orders table, initializing it from the export if needed.

    The table is compacted once `compact_at` deltas have accumulated.
    """
    orders = CurrentOrders.at(
        spark, output_dir or new_scratch_path(spark, "current-orders")
    )
    orders.start_from(read_table(spark, data_dir, "retail_orders"))
    orders.merge(read_table(spark, data_dir, "order_updates"))
    orders.compact(compact_at)
    return orders.read()


def latest_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change record for each order, breaking ties by highest update ID."""
    updates = read_table(spark, data_dir, "order_updates")
    return get_latest_per_key(updates, ["order_id"], ["changed_at", "update_id"])


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("order_id").agg(
        F.max(struct(*_VERSION_COLUMNS)).alias("change")
    )


def _merge_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest version of each order. Nulls sort first, so any change supersedes an export row."""
    origin = col("row_origin")
    updated_origin = when((origin == "kept") & isnotnull("change"), "updated")
    return (
        orders.join(_get_latest_changes(changes), "order_id", "full")
        .withColumn("latest", greatest(struct(*_VERSION_COLUMNS), "change"))
        .select(
            "order_id",
            "latest.*",
            coalesce(updated_origin, origin, lit("inserted")).alias("row_origin"),
        )
        .select(orders.columns)
    )
