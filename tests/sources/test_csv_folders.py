"""The damaged files here are made up for the tests."""

from itertools import product

import pytest

from tests.support import assert_same_rows, create_df
from tillworks.session import session_settings
from tillworks.sources.csv_folders import CsvQuotingError, read_checked_csv
from tillworks.sources.formats import CSV

SCHEMA = "id int, text string"


@pytest.fixture(autouse=True)
def small_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        yield


def test_only_files_with_multiline_values_are_read_unsplit(spark, tmp_path):
    (tmp_path / "plain one.csv").write_text(
        "".join(f'{n},"a,""b"""\n' for n in range(1000))
    )
    (tmp_path / "with breaks.csv").write_text(
        "".join(f'{n},"a\n\n""b""\nc"\n' for n in range(1000))
    )
    df = read_checked_csv(spark, str(tmp_path), SCHEMA)

    assert_same_rows(
        df.collect(),
        [(n, text) for n in range(1000) for text in ('a,"b"', 'a\n\n"b"\nc')],
    )
    partition_counts = dict(
        df.selectExpr("text", "spark_partition_id()")
        .distinct()
        .groupBy("text")
        .count()
        .collect()
    )
    assert partition_counts['a,"b"'] > 5


@pytest.mark.parametrize(
    "damage",
    [
        {2: '2,"open'},
        {999: '9,"open'},
        {2: '2,"open', 700: '7,"open'},
        {2: '2,5" wide'},
    ],
)
def test_malformed_quoting_is_rejected_at_any_position(spark, tmp_path, damage):
    (tmp_path / "orders.csv").write_text(
        "".join(f"{damage.get(n, f'{n},fine')}\n" for n in range(1000))
    )
    with pytest.raises(CsvQuotingError, match="orders.csv"):
        read_checked_csv(spark, str(tmp_path), SCHEMA)


def test_text_without_line_feeds_round_trips_through_split_read(spark, tmp_path):
    rows = list(
        enumerate(
            "".join(chars)
            for size in (1, 2, 3)
            for chars in product('", \\\r\t#\0é', repeat=size)
        )
    )
    CSV.write(create_df(spark, rows, SCHEMA), str(tmp_path / "out"))
    assert_same_rows(
        read_checked_csv(spark, str(tmp_path / "out"), SCHEMA, "\n").collect(), rows
    )
