"""A persisted SCD Type 2 history of the periods that each order spent in each status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, struct

from tillworks.operators.joins import lookup_join
from tillworks.operators.top_k import get_latest_per_key
from tillworks.operators.windows import SplitWindow
from tillworks.scratch import new_scratch_path, materialize_to_parquet
from tillworks.sources.snapshots import SnapshotTable
from tillworks.sources.tables import read_table

_CHANGES_SCHEMA = (
    "order_id bigint, changed_at timestamp_ntz, update_id bigint, order_status string"
)
_PERIODS_SCHEMA = (
    "order_id bigint, period_no bigint, order_status string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "first_update_id bigint, revision int"
)


class StatusHistory:
    """Status periods of all orders, stored with their change log since a late-arriving change may split any period.

    Each batch appends its changes and recomputed periods for the affected orders; reads take each order's
    latest revision. Batches are idempotent and order-independent, so an interrupted one can be retried.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._changes = SnapshotTable(spark, f"{path}/changes", _CHANGES_SCHEMA)
        self._periods = SnapshotTable(spark, f"{path}/periods", _PERIODS_SCHEMA)

    def add(self, updates: DataFrame) -> None:
        """Ingest a batch of change records, skipping those with a null `changed_at`."""
        valid_updates = updates.filter(col("changed_at").isNotNull())
        self._changes.append(
            _deduplicate_changes(
                valid_updates.select(
                    "order_id", "changed_at", "update_id", "order_status"
                )
            )
        )

        *prior_parts, new_part = self._changes.current().parts
        changes = self._changes.read([new_part])
        if prior_parts:
            prior_changes = lookup_join(
                self._changes.read(prior_parts),
                changes.select("order_id").distinct(),
                "order_id",
                "inner",
            )
            changes = materialize_to_parquet(
                _deduplicate_changes(changes.unionByName(prior_changes)),
                "status-changes",
            )
        self._periods.append(
            build_status_periods(changes).withColumn(
                "revision", lit(self._periods.version() + 1)
            )
        )

    def read(self) -> DataFrame:
        """Return one row per period. `valid_to` is the start of the order's next period, or null for its last."""
        parts = self._periods.current().parts
        periods = self._periods.read(parts)
        if len(parts) > 1:
            latest_revisions = (
                self._periods.read(parts[1:])
                .groupBy("order_id")
                .agg(F.max("revision").alias("newest"))
            )
            periods = lookup_join(periods, latest_revisions, "order_id").filter(
                "newest IS NULL OR revision = newest"
            )
        return periods.drop("revision", "newest")

    def compact(self) -> None:
        """Rewrite both tables without superseded rows to speed up reads."""
        self._changes.commit(_deduplicate_changes(self._changes.read()))
        self._periods.commit(self.read().withColumn("revision", lit(0)))


def order_status_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Apply the change records to the persisted order status history and return all periods."""
    history = StatusHistory(
        spark, output_dir or new_scratch_path(spark, "status-history")
    )
    history.add(read_table(spark, data_dir, "order_updates"))
    if compact:
        history.compact()
    return history.read()


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Collapse consecutive same-status changes into periods. Changes must be unique by order and timestamp."""
    window = SplitWindow(changes, ["order_id"], ["changed_at"])
    status = struct("order_status")
    with_previous = window.nearby(
        changes, 1, lambda spec: {"previous": lag(status).over(spec)}
    )
    period_starts = materialize_to_parquet(
        with_previous.filter(~status.eqNullSafe(col("previous"))).drop("previous"),
        "period-starts",
    )
    periods = window.nearby(
        window.numbered(period_starts, "period_no"),
        1,
        lambda spec: {"valid_to": lead("changed_at").over(spec)},
    )
    periods = periods.withColumnsRenamed(
        {"changed_at": "valid_from", "update_id": "first_update_id"}
    )
    return periods.select(
        "order_id",
        "period_no",
        "order_status",
        "valid_from",
        "valid_to",
        "first_update_id",
    )


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    return get_latest_per_key(changes, ["order_id", "changed_at"], ["update_id"])
