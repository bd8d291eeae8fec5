import itertools
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from tillworks.llm.components import find_component_roots, build_star_forest
from tillworks.llm.jobs import near_copy_components
from tillworks.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    build_bucket_masks,
    find_near_duplicate_groups,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_roots(edges):
    components = {}
    for a, b in edges:
        if b not in components.setdefault(a, {a}):
            merged = components[a] | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def brute_force_hamming_pairs(fingerprints, radius):
    return (
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    )


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_ROWS, []], ids=["sample", "odd", "empty"]
)
def test_job_matches_brute_force(spark, corpus, sample_dir, rows):
    data_dir = sample_dir if rows is None else corpus(documents=rows)
    doc_hashes = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    ]
    roots = reference_component_roots(
        brute_force_hamming_pairs({simhash for _, simhash in doc_hashes}, 4)
    )
    rows_with_id = sorted(row for row in doc_hashes if row[0] is not None)
    min_id_by_root = {
        roots.get(simhash, simhash): doc_id
        for doc_id, simhash in reversed(rows_with_id)
    }
    expected = [
        (doc_id, f"{simhash:016x}", min_id_by_root.get(roots.get(simhash, simhash)))
        for doc_id, simhash in doc_hashes
    ]
    assert_same_rows(near_copy_components(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    ("radius", "lane_size"), [(4, 5000), (4, 20), (1, 20), (7, 100)]
)
def test_tiled_search_preserves_components_across_bucket_sizes(
    spark, cluster_plans, radius, lane_size
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]
    for source_index in [*range(600), *[5] * 400]:
        flipped_bits = rng.sample(range(64), rng.randint(1, radius + 1))
        fingerprints.append(
            fingerprints[source_index] ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()
    edges = find_near_duplicate_edges(
        create_df(spark, zip(fingerprints), "fingerprint bigint"), radius, lane_size
    ).collect()
    assert reference_component_roots(edges) == reference_component_roots(
        brute_force_hamming_pairs(fingerprints, radius)
    )
    assert len(edges) < 8 * len(fingerprints)


@pytest.mark.parametrize("lanes", [0, 3, 5000, 10**7])
def test_bit_flips_within_radius_leave_at_least_one_mask_unaffected(lanes):
    rng = random.Random(5)
    masks = build_bucket_masks(lanes, 4)
    assert all(2 ** (mask % 2**64).bit_count() >= lanes for mask in masks)
    for _ in range(3000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)


def test_connected_components_of_chain_star_and_random_graphs(spark, cluster_plans):
    rng = random.Random(6)
    edges = [
        *itertools.pairwise(rng.sample(range(-60, 0), 60)),
        *((5000, leaf) for leaf in range(1000, 2500)),
        *((rng.randrange(200), rng.randrange(200)) for _ in range(150)),
        (7000, 7000),
    ]
    expected = reference_component_roots(edges)
    assert dict(zip(*build_star_forest(*np.array(edges).T))) == expected
    roots_df = find_component_roots(
        create_df(spark, [*edges, (None, 3)], "a bigint, b bigint")
    )
    assert_same_rows(roots_df.collect(), expected.items())


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, cluster_plans
):
    text = prose(1, 4000)
    near_duplicates = [
        (8, text),
        (8, text),
        (9, f"{text} more"),
        (None, text.replace("ka", "KA")),
    ]
    near_duplicates += [(doc_id, text) for doc_id in range(10, 99)]
    other_rows = [
        (2, None),
        (3, " "),
        (4, "alone"),
        (4, "also alone"),
        (None, "without an id"),
        (None, "without an id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, near_duplicates + other_rows))
    deduplicated = drop_near_duplicates(
        docs_df, find_near_duplicate_groups(docs_df)
    ).collect()
    assert_same_rows(
        deduplicated,
        [
            (*row, *["mine"] * len(CONFLICTING_COLUMNS))
            for row in [(8, text), (2, None), *other_rows[2:5]]
        ],
    )
