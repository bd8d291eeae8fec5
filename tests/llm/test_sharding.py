import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, max_partition_fraction
from tillworks.llm.jobs import document_shards
from tillworks.llm.sharding import assign_shards, build_hash_ring
from tillworks.llm.tables import read_corpus_table
from tillworks.sources.tables import physical_row_id


def reference_shard_assignments(key_hashes, num_shards, virtual_nodes):
    ring = build_hash_ring(num_shards, virtual_nodes)
    loads = Counter()
    assignments = {}
    for key_hash in sorted(key_hashes):
        ring_index = bisect_left(ring, (key_hash,))
        candidate_shards = (shard for _, shard in ring[ring_index:] + ring[:ring_index])
        shard = next(
            s
            for s in candidate_shards
            if loads[s]
            < len(key_hashes) // num_shards + (s < len(key_hashes) % num_shards)
        )
        assignments[key_hash] = (shard, loads[shard])
        loads[shard] += 1
    return assignments


def assert_balanced(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


@pytest.mark.parametrize(
    ("rows", "shards", "virtual_nodes"),
    [(1003, 8, 16), (500, 5, 1), (3, 8, 4), (10, 1, 2)],
)
def test_assign_shards_matches_sequential_reference(
    spark, cluster_plans, rows, shards, virtual_nodes
):
    result = assign_shards(
        spark.range(rows).withColumn("hash", xxhash64("id")),
        shards,
        "id",
        virtual_nodes,
    )
    assignments = {row.hash: (row.shard, row.slot) for row in result.collect()}
    assert len(assignments) == rows
    assert assignments == reference_shard_assignments(
        assignments, shards, virtual_nodes
    )
    assert_native_plan(result)


def test_adding_shard_reassigns_bounded_fraction_of_keys(spark):
    before, after = (
        dict(assign_shards(spark.range(20_000), n, "id").drop("slot").collect())
        for n in (8, 9)
    )
    assert sum(before[key] != after[key] for key in before) / len(before) < 1 / 9 + 0.08


def test_hot_and_null_keys_are_balanced_across_shards_and_partitions(
    spark, cluster_plans
):
    skewed_df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS doc_id"
    )
    result = assign_shards(skewed_df, 8)
    assert_balanced(result.collect(), 8)
    assert max_partition_fraction(result) < 0.25


def test_physical_row_id_breaks_ties_between_duplicate_rows(
    spark, cluster_plans, corpus
):
    docs_df = read_corpus_table(
        spark, corpus(documents=[(1, "same")] * 50), "documents"
    )
    assert_balanced(assign_shards(docs_df, 4, tie_break=physical_row_id()).collect(), 4)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, [(1, "a")])).withColumn(
        "shard", lit("old")
    )
    (row,) = assign_shards(docs_df, 1).collect()
    assert (row.shard, row.slot, {row[name] for name in CONFLICTING_COLUMNS}) == (
        0,
        0,
        {"mine"},
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_job_returns_metadata_for_every_document(spark, corpus, rows):
    result = document_shards(spark, corpus(documents=rows)).collect()
    assert_balanced(result, 8)
    encoded = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    assert_same_rows(
        [row[:4] for row in result],
        [(doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in encoded],
    )
