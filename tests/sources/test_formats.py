from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest

from tests.support import (
    assert_same_frames,
    list_data_files,
    execute_and_get_plan,
    create_df,
)
from tillworks.session import session_settings
from tillworks.sources.formats import (
    AVRO,
    CSV,
    JSON_LINES,
    ORC,
    PARQUET,
    read_sequence_files,
    write_sequence_files,
)

TEXTS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product('", \\\n\r\t#\0é', repeat=length)
]
FORMATS = {
    "csv": CSV,
    "gzip csv": CSV.using(header=True, compression="gzip"),
    "json": JSON_LINES,
}
BINARY_FORMATS = {"parquet": PARQUET, "orc": ORC, "avro": AVRO}


@pytest.mark.parametrize("name", FORMATS | BINARY_FORMATS)
def test_round_trip_preserves_special_characters(spark, tmp_path, name):
    df = create_df(
        spark, [(text, text) for text in [*TEXTS, None]], "first string, last string"
    ).repartition(40)
    assert_same_frames(
        (FORMATS | BINARY_FORMATS)[name].export(df, str(tmp_path / "out")), df
    )


@pytest.mark.parametrize("name", BINARY_FORMATS)
def test_round_trip_preserves_all_data_types(spark, tmp_path, name):
    schema = (
        "a int, b bigint, c float, d double, e boolean, f binary, g date, h timestamp_ntz, "
        "i decimal(18,2), j array<int>, k map<string,int>, l struct<x:int>"
    )
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    scalar_values = (
        1,
        2**62,
        0.5,
        float("nan"),
        True,
        b"\0\xff",
        date(2024, 2, 29),
        timestamp,
        Decimal("0.10"),
    )
    df = create_df(
        spark,
        [(*scalar_values, [None], [("k", None)], {"x": None}), (None,) * 12],
        schema,
    )
    assert_same_frames(BINARY_FORMATS[name].export(df, str(tmp_path / "out")), df)


def test_avro_writes_container_files_with_embedded_schema(spark, tmp_path):
    AVRO.write(spark.range(3, numPartitions=1), str(tmp_path / "out"))
    (content,) = (file.read_bytes() for file in list_data_files(tmp_path / "out"))
    assert content.startswith(b"Obj\x01") and b"avro.schema" in content


def test_sequence_files_have_text_keys_and_values(spark, tmp_path):
    pairs_df = create_df(
        spark, [("", "a\nb"), ("é", ""), ("é", "🏕")], "key string, value string"
    ).coalesce(1)
    write_sequence_files(pairs_df, str(tmp_path / "out"))
    (content,) = (file.read_bytes() for file in list_data_files(tmp_path / "out"))
    assert (
        content.startswith(b"SEQ") and content.count(b"org.apache.hadoop.io.Text") == 2
    )
    loaded_df = read_sequence_files(spark, str(tmp_path / "out"), pairs_df.schema)
    assert_same_frames(loaded_df, pairs_df)
    assert "PythonRDD" not in loaded_df._jdf.rdd().toDebugString()


@pytest.mark.parametrize(
    ("mode", "outcome"), [("error", "refused"), ("ignore", "skipped")]
)
def test_error_and_ignore_modes_preserve_existing_output(
    spark, tmp_path, mode, outcome
):
    assert PARQUET.publish(spark.range(0), str(tmp_path / "out"), mode) == "written"
    original_files = {file: file.read_bytes() for file in (tmp_path / "out").iterdir()}
    assert PARQUET.publish(spark.range(5), str(tmp_path / "out"), mode) == outcome
    assert {
        file: file.read_bytes() for file in (tmp_path / "out").iterdir()
    } == original_files


def test_overwrite_replaces_all_partitions_and_filters_prune_partitions(
    spark, tmp_path
):
    df = spark.range(9).selectExpr("id", "id % 3 AS kind")
    path = str(tmp_path / "out")
    PARQUET.write(df, path, partition_by=["kind"])
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        PARQUET.write(df.filter("kind > 0"), path, "overwrite", ["kind"])

    loaded_df = PARQUET.read(spark, path, df.schema)
    assert_same_frames(loaded_df, df.filter("kind > 0"))
    assert "PartitionFilters: [isnotnull(kind" in execute_and_get_plan(
        loaded_df.filter("kind = 1")
    )
