"""Build a global index of web captures by URL key and timestamp using an external merge sort.

Each task sorts its partition into a run. Sampled splitters partition all runs into the same key
ranges, and each range's segments are merged with a loser tree (Knuth, The Art of Computer
Programming, 5.4.1). The sort key ends with the record's archive and offset, so a single URL's
history can span several ranges, which prevents skew.
"""

import itertools
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from tillworks.functions import ColumnOrName
from tillworks.scratch import materialize_to_parquet
from tillworks.session import get_shuffle_partitions

_SAMPLED_KEYS_PER_RANGE = 20
_MIN_RANGE_ROWS = 1000

# Groups: the host without a leading www, a port other than 80 and 443, the path and the query.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)(?::80|:443|(:\d+))?(/[^?#]*)?(?:\?([^#]*))?(?:#|\z)"
)


def url_key(url: ColumnOrName) -> Column:
    """Canonicalize a URL into a sortable SURT-style key, e.g. `com,example,blog)/path?a=1&b=2`.

    Lowercases the URL, sorts its query parameters and strips the scheme, user info, www prefix,
    default port, trailing slash and fragment.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        port,
        lit(")/"),
        btrim(path, lit("/")),
        regexp_replace(sorted_query, "^(?=.)", "?"),
    )


def build_capture_index(records: DataFrame, range_rows: int = 250_000) -> DataFrame:
    """Add or replace each capture's `url_key` and zero-based index `position`.

    `records` is the output of `read_archives`. Captures are ordered by URL key, timestamp, page id,
    archive and offset, so each URL's history is contiguous. Null URLs and timestamps sort first,
    null ids sort last, and duplicate rows are adjacent. Empty input returns an empty DataFrame.
    Each task merges about `range_rows` captures at a time.
    """
    keyed = records.drop("position").withColumn("url_key", url_key("url"))
    captures = materialize_to_parquet(
        keyed.select(_sort_key().alias("sort_key"), struct("*").alias("row")),
        "captures",
    )

    segment_schema = (
        StructType()
        .add("range", "integer")
        .add("size", "long")
        .add("captures", ArrayType(captures.schema))
    )
    partition_runs = partial(
        _partition_sorted_runs, splitters=_sample_range_bounds(captures, range_rows)
    )
    segments = materialize_to_parquet(
        captures.sortWithinPartitions("sort_key").mapInArrow(
            partition_runs, segment_schema
        ),
        "capture-runs",
    )

    range_sizes = dict(sorted(segments.groupBy("range").sum("size").collect()))
    range_offsets = dict(
        zip(range_sizes, itertools.accumulate(range_sizes.values(), initial=0))
    )

    def merge_range(runs: pa.Table) -> pa.Table:
        rows = _merge_sorted_runs(runs["captures"].combine_chunks())
        return pa.table(
            {
                "row": rows,
                "position": range_offsets[runs["range"][0].as_py()]
                + np.arange(len(rows)),
            }
        )

    merged_schema = (
        StructType().add("row", captures.schema["row"].dataType).add("position", "long")
    )
    return (
        segments.groupBy("range")
        .applyInArrow(merge_range, merged_schema)
        .select("row.*", "position")
    )


def summarize_capture_history(index: DataFrame) -> DataFrame:
    """Return the first index position, capture count, version count and time range for each `url_key`."""
    return index.groupBy("url_key").agg(
        F.min("position").alias("first_position"),
        count("*").alias("captures"),
        count_distinct("payload_digest").alias("versions"),
        F.min("captured_at").alias("first_captured_at"),
        F.max("captured_at").alias("last_captured_at"),
    )


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Perform a k-way merge of sorted runs, using one comparison per tournament tree level for each item."""
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def read_next(run_id: int) -> tuple:
        """Return (exhausted, item, run_id), so exhausted runs sort last and ties go to the earlier run."""
        for item in iterators[run_id]:
            return False, item, run_id
        return True, None, run_id

    # Node n has children 2n and 2n + 1. Leaves are the runs; each internal node stores the loser of its match.
    winners = [None] * num_runs + [read_next(run_id) for run_id in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    exhausted, item, run_id = winners[1] if runs else (True, None, 0)
    while not exhausted:
        yield item
        winner = read_next(run_id)
        node = (num_runs + run_id) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run_id = winner


def _sort_key() -> Column:
    """Build a binary key whose byte order matches the index order."""
    unsigned_id = coalesce(
        lpad(F.hex(col("page_id").bitwiseXOR(-(2**63))), 16, "0"), lit("~")
    )
    parts = (
        "url_key",
        "captured_at",
        unsigned_id,
        "archive",
        lpad(F.hex("offset"), 16, "0"),
    )
    return concat_ws("\0", *(coalesce(part, lit("")) for part in parts)).cast("binary")


def _sample_range_bounds(captures: DataFrame, range_rows: int) -> list[bytes]:
    num_rows = captures.count()
    num_partitions = get_shuffle_partitions(captures.sparkSession)
    num_ranges = max(
        math.ceil(num_rows / range_rows),
        min(num_partitions, num_rows // _MIN_RANGE_ROWS),
    )
    if num_ranges <= 1:
        return []
    sample = captures.select("sort_key").sample(
        min(_SAMPLED_KEYS_PER_RANGE * num_ranges / num_rows, 1.0), 0
    )
    keys = sorted(sample.toArrow()["sort_key"].to_pylist())
    return [keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys]


def _partition_sorted_runs(
    batches: Iterator[pa.RecordBatch], splitters: list[bytes]
) -> Iterator[pa.RecordBatch]:
    """Split each sorted batch by key range, emitting one row of captures per non-empty range."""
    for batch in batches:
        range_ids = np.array(
            [bisect_right(splitters, key) for key in batch["sort_key"].to_pylist()],
            np.int32,
        )
        unique_range_ids, starts, sizes = np.unique(
            range_ids, return_index=True, return_counts=True
        )
        segments = pa.ListArray.from_arrays(
            np.append(starts, len(batch)), batch.to_struct_array()
        )
        yield pa.record_batch(
            {"range": unique_range_ids, "size": sizes, "captures": segments}
        )


def _merge_sorted_runs(runs: pa.ListArray) -> pa.Array:
    captures = runs.flatten()
    keys = captures.field("sort_key").to_pylist()
    bounds = itertools.pairwise(
        itertools.accumulate(runs.value_lengths().to_pylist(), initial=0)
    )
    merged = loser_tree_merge(
        [zip(keys[start:end], range(start, end)) for start, end in bounds]
    )
    return captures.field("row").take([row_index for _, row_index in merged])
