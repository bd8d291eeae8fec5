import base64
import gzip
import hashlib

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_TEXTS, read_rows, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    evaluate_column_function,
    fail_first_attempt,
    create_df,
    max_partition_fraction,
)
from tillworks.llm.capture_index import (
    summarize_capture_history,
    build_capture_index,
    loser_tree_merge,
    url_key,
)
from tillworks.llm.jobs import page_archive_index
from tillworks.llm.warc import read_archives, write_archives

CAPTURE_TIMESTAMP = "2024-03-10 12:00:00"
# The URL with an injected header and the page that mimics a WARC record are synthetic test data.
EDGE_CASE_PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ),
    (-1, None, "One"),
    (
        20,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (21, "", None),
    (None, "http://ü.example/", "One"),
]


def pages(spark, rows):
    return create_df(spark, rows, "page_id bigint, url string, html string")


def expected_records(rows):
    for page_id, html in rows:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, text in rows
            if (text or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_PAGES, []], ids=["sample", "odd", "empty"]
)
def test_job_round_trips_pages_into_sorted_index(
    spark, cluster_plans, corpus, sample_dir, rows
):
    data_dir = sample_dir if rows is None else corpus(pages=rows)
    result = sorted(
        page_archive_index(spark, data_dir).collect(), key=lambda row: row.position
    )
    assert_same_rows(
        [row[:5] for row in result],
        expected_records(read_rows(data_dir, "pages", "page_id", "html")),
    )
    assert [row.position for row in result] == list(range(len(result)))
    assert [row.url_key for row in result] == sorted(row.url_key for row in result)


def test_writes_one_gzip_member_per_record_despite_task_retries(spark, tmp_path):
    rows = [
        (1, "http://a.example/", "é"),
        (2, "http://b.example/", "é"),
        (3, "http://c.example/", "x" * (1 << 24)),
    ]
    output_dir = tmp_path / "crawl[1]"
    write_archives(
        with_conflicting_columns(fail_first_attempt(pages(spark, rows).coalesce(1))),
        str(output_dir),
        lit(CAPTURE_TIMESTAMP),
    )
    records = sorted(
        read_archives(spark, str(output_dir), with_payloads=True).collect()
    )
    assert [row.payload for row in records] == ["é".encode(), None, b"x" * (1 << 24)]

    (archive,) = output_dir.glob("*.warc.gz")
    members = [
        gzip.decompress(archive.read_bytes()[row.offset : row.offset + row.length])
        for row in records
    ]
    assert gzip.decompress(archive.read_bytes()) == b"".join(members)
    headers = (
        member.decode().split("\r\n\r\n")[0].splitlines() for member in members[:2]
    )
    response, revisit = (
        dict(line.split(": ", 1) for line in header[1:]) for header in headers
    )
    assert members[0].startswith(b"WARC/1.1\r\n") and members[0].endswith(
        "\r\n\r\né\r\n\r\n".encode()
    )
    assert (revisit["WARC-Refers-To"], revisit["WARC-Date"]) == (
        response["WARC-Record-ID"],
        "2024-03-10T12:00:00Z",
    )


def test_small_payloads_and_duplicate_rows_are_written_as_responses(spark, tmp_path):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (3, "v", "abc"),
    ]
    write_archives(
        pages(spark, rows), str(tmp_path / "out"), lit(None), min_revisit_bytes=3
    )
    records = sorted(
        read_archives(spark, str(tmp_path / "out"))
        .select("page_id", "url", "record_type")
        .collect()
    )
    assert [row.record_type for row in records] == ["response"] * 4 + ["revisit"]


@pytest.mark.parametrize(
    "complaint", ["ends in the middle", "does not have its digest"]
)
def test_corrupt_archive_raises_error(spark, tmp_path, complaint):
    write_archives(
        pages(spark, [(1, "u", "payload")]),
        str(tmp_path / "out"),
        lit(CAPTURE_TIMESTAMP),
    )
    content = b"".join(
        file.read_bytes() for file in (tmp_path / "out").glob("*.warc.gz")
    )
    # Deliberately corrupt the archive for this test.
    corrupted = gzip.compress(
        gzip.decompress(content).replace(b"\npayload", b"\nPAYLOAD")
    )
    (tmp_path / "damaged.warc.gz").write_bytes(
        content[:-9] if "ends" in complaint else corrupted
    )
    with pytest.raises(Exception, match=complaint):
        read_archives(spark, str(tmp_path / "damaged.warc.gz")).collect()


def test_single_member_archive_returns_all_records_or_raises_if_truncated(
    spark, tmp_path
):
    rows = [(1, "u", "first"), EDGE_CASE_PAGES[-3], (30, "v", "first")]
    write_archives(pages(spark, rows), str(tmp_path / "out"), lit(CAPTURE_TIMESTAMP))
    uncompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out").glob("*.warc.gz")
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(uncompressed))
    records_df = read_archives(spark, str(tmp_path / "whole.warc.gz"))
    actual = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    ).collect()
    assert_same_rows(
        actual, expected_records([(page_id, html) for page_id, _, html in rows])
    )

    # Deliberately truncate the last record for this test.
    (tmp_path / "short.warc.gz").write_bytes(gzip.compress(uncompressed[:-7]))
    with pytest.raises(Exception, match="does not have its length"):
        read_archives(spark, str(tmp_path / "short.warc.gz")).collect()


@settings(database=None, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_loser_tree_merge_matches_full_sort(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_equivalent_urls_normalize_to_same_key(spark):
    expected_keys = {
        "https://WWW.Example.com:443/A/?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://user@example.com/a?a=1&b=2": "com,example)/a?a=1&b=2",
        "http://blog.example.com:8080": "com,example,blog:8080)/",
        "example.com?": "com,example)/",
        "": ")/",
        None: None,
    }
    assert evaluate_column_function(spark, url_key, expected_keys) == list(
        expected_keys.values()
    )


def test_hot_url_captures_are_time_ordered_and_spread_across_partitions(
    spark, cluster_plans
):
    records_df = spark.range(0, 6000, 1, 7).selectExpr(
        "id - 3000 AS page_id",
        "CASE WHEN id % 2 = 0 THEN 'hot.example' WHEN id > 9 THEN concat('example.org/', id % 700) END AS url",
        "concat('2024-01-', 10 + id % 19, 'T00:00:00Z') AS captured_at",
        "string(id % 3) AS payload_digest",
        "'a' AS archive",
        "id AS offset",
        "'old' AS position",
    )
    index_df = build_capture_index(with_conflicting_columns(records_df), range_rows=100)
    rows = sorted(
        index_df.collect(),
        key=lambda row: (row.url_key or "", row.captured_at, row.page_id),
    )
    assert [row.position for row in rows] == list(range(6000))
    assert max_partition_fraction(index_df) < 0.3
    (history,) = (
        summarize_capture_history(index_df)
        .filter("url_key = 'example,hot)/'")
        .collect()
    )
    assert history[1:] == (5, 3000, 3, "2024-01-10T00:00:00Z", "2024-01-28T00:00:00Z")
