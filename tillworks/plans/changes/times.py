"""Order update time analysis. Timestamps are timezone-naive UTC and do not depend on the session time zone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    hour,
    lag,
    minute,
    posexplode,
    second,
    struct,
)

from tillworks.functions.dates import (
    epoch_seconds,
    exact_time,
    from_epoch_seconds,
    second_text,
    utc_to_local,
    with_epoch_text,
)
from tillworks.operators.windows import SplitWindow
from tillworks.sources.tables import read_table


def update_time_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert `changed_at` to time components, epoch seconds, a string and New York time, and parse `order_date`."""
    changed_at = col("changed_at")
    return read_table(spark, data_dir, "order_updates").select(
        "update_id",
        hour(changed_at).alias("utc_hour"),
        minute(changed_at).alias("utc_minute"),
        second(changed_at).alias("utc_second"),
        epoch_seconds(changed_at).alias("epoch_seconds"),
        second_text(changed_at).alias("utc_text"),
        utc_to_local(changed_at, "America/New_York").alias("new_york_time"),
        exact_time("order_date").alias("placed_at"),
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and average elapsed hours for each status transition.

    Updates within an order are sorted by timestamp, then by update ID. Duplicate records count once,
    and updates with a null `changed_at` are excluded.
    """
    updates = read_table(spark, data_dir, "order_updates").filter(
        col("changed_at").isNotNull()
    )
    updates = updates.select("order_id", "changed_at", "update_id", "order_status")
    change = struct("order_status", "changed_at")
    transitions = SplitWindow(
        updates, ["order_id"], ["changed_at"], ["update_id"]
    ).nearby(
        updates.distinct(),
        reach=1,
        columns=lambda window: {"previous": lag(change).over(window)},
    )

    elapsed_seconds = epoch_seconds("changed_at") - epoch_seconds("previous.changed_at")
    return (
        transitions.filter(col("previous").isNotNull())
        .groupBy(
            col("previous.order_status").alias("from_status"),
            col("order_status").alias("to_status"),
        )
        .agg(
            count("*").alias("transition_count"),
            (avg(elapsed_seconds) / 3600).alias("avg_hours"),
        )
    )


def hourly_update_backlog(
    spark: SparkSession,
    data_dir: str,
    timezone: str = "America/New_York",
    time_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Count the updates created, received and still in flight for each hour with activity.

    Arrival time is clamped to no earlier than `changed_at`. Duplicate records count once, and updates with
    a null `changed_at` are excluded. `local_text` is the start of the hour in `timezone` and `time_format`.
    """
    change_hour, arrival_hour = (
        floor(epoch_seconds(ts) / 3600) * 3600
        for ts in ("changed_at", greatest("changed_at", "received_at"))
    )
    updates = read_table(spark, data_dir, "order_updates").filter(
        col("changed_at").isNotNull()
    )
    changes = updates.select(
        "update_id", change_hour.alias("made"), arrival_hour.alias("arrived")
    ).distinct()
    events = changes.select(
        posexplode(array("made", "arrived")).alias("is_arrival", "hour_epoch")
    )
    hourly_counts = events.groupBy("hour_epoch").agg(
        count_if(col("is_arrival") == 0).alias("made_count"),
        F.sum("is_arrival").alias("arrived_count"),
    )

    # There is at most one row per hour, so an unpartitioned window is safe for the running total.
    backlog = F.sum(col("made_count") - col("arrived_count")).over(
        Window.orderBy("hour_epoch")
    )
    return with_epoch_text(
        hourly_counts, "local_text", "hour_epoch", timezone, time_format
    ).select(
        "hour_epoch",
        from_epoch_seconds("hour_epoch").alias("hour_start"),
        "local_text",
        "made_count",
        "arrived_count",
        backlog.alias("backlog"),
    )
