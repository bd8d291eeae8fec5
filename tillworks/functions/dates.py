"""Date and timestamp helpers for untrusted strings, independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    current_timestamp,
    expr,
    from_unixtime,
    get,
    hour,
    lit,
    minute,
    second,
    split,
    substring_index,
    timestamp_seconds,
    to_date,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
)

from tillworks.functions import ColumnOrName, as_column
from tillworks.session import session_settings

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def leading_day(text: ColumnOrName) -> Column:
    """Parse a leading yyyy-MM-dd date, returning null if it is missing or invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}"), text.substr(1, 10).try_cast("date"))


def exact_time(text: ColumnOrName) -> Column:
    """Strictly parse a yyyy-MM-dd HH:mm:ss timestamp, returning null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_utc(text: ColumnOrName, fmt: str) -> Column:
    """Parse the entire string as a UTC timestamp using `fmt` (e.g. 'dd-MM-yyyy'), or return null.

    Year 0000 also returns null: Spark accepts it, but tills use it as a missing-date placeholder.
    """
    timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{fmt} X"))
    return when(timestamp >= lit("0001-01-01 00:00:00Z").cast("timestamp"), timestamp)


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC `timestamp_ntz`. A plain cast would use the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return epoch + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)


def extract_month_part(text: ColumnOrName) -> Column:
    """Extract the month (the second '-'-delimited field) from a date string without validating it."""
    return get(split(text, "-", 3), 1)


def epoch_seconds(utc_time: ColumnOrName) -> Column:
    """Convert a UTC `timestamp_ntz` to Unix epoch seconds, rounding down."""
    days = unix_date(to_date(utc_time)).cast("bigint")
    return (
        days * 86400 + hour(utc_time) * 3600 + minute(utc_time) * 60 + second(utc_time)
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC `timestamp_ntz`."""
    return to_utc_ntz(timestamp_seconds(seconds))


def with_epoch_text(
    df: DataFrame, output_col: str, seconds: ColumnOrName, time_zone: str, fmt: str
) -> DataFrame:
    """Add `output_col` with epoch seconds formatted in `time_zone` using `fmt` (e.g. 'HH:mm z').

    Spark only formats in the session time zone, but binds it when the column is added to a DataFrame.
    """
    with session_settings(df.sparkSession, {"spark.sql.session.timeZone": time_zone}):
        return df.withColumn(output_col, from_unixtime(seconds, fmt))


def second_text(time: ColumnOrName) -> Column:
    """Format a `timestamp_ntz` as yyyy-MM-dd HH:mm:ss.

    `date_format` would convert through the session time zone and shift times that fall in a DST gap.
    """
    return substring_index(as_column(time).cast("string"), ".", 1)


def utc_to_local(utc_time: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC `timestamp_ntz` to local time in `time_zone`."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_time)


def utc_now() -> Column:
    """Return the query start time as a UTC `timestamp_ntz`, constant across rows."""
    return to_utc_ntz(current_timestamp())
