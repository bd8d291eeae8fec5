import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, create_df
from tillworks.operators.hierarchy import sum_descendants, find_roots


def make_chain(start_id, length, root_parent):
    return {start_id: root_parent} | {
        node: node - 1 for node in range(start_id + 1, start_id + length)
    }


def make_cycle(start_id, length):
    return make_chain(start_id, length, start_id + length - 1)


def make_random_parents(seed):
    rng = random.Random(seed)
    return {node: rng.choice([None, 999, *range(120)]) for node in range(120)}


HIERARCHY_CASES = {
    "only tops": {1: None, 2: 99},
    "chains that end at a power of two": make_chain(0, 8, None)
    | make_chain(100, 9, 99)
    | make_chain(200, 17, None),
    "only a broken chain": make_chain(0, 10, 99),
    "long chain": make_chain(0, 300, None),
    "only rings": make_cycle(0, 1)
    | make_cycle(10, 2)
    | make_cycle(20, 8)
    | make_cycle(100, 37),
    "low ids under a ring": make_cycle(500, 5)
    | make_chain(0, 70, 502)
    | make_chain(100, 3, 504),
    "random": make_random_parents(4),
}


def walk_ancestors(node, parents):
    """Return the path of distinct nodes from `node` through its ancestors, and whether a cycle was detected."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node in path


def create_nodes_df(spark, parents):
    rows = [
        (node, parent, node * 10 if node % 7 else None)
        for node, parent in parents.items()
    ]
    return create_df(spark, rows, "id bigint, boss bigint, pay bigint")


@pytest.mark.parametrize("parents", HIERARCHY_CASES.values(), ids=HIERARCHY_CASES)
def test_find_roots_matches_reference_traversal(spark, parents):
    def compute_expected_root(node):
        path, has_cycle = walk_ancestors(node, parents)
        return (
            (None,) * 3
            if has_cycle
            else (path[-1], len(path) - 1, parents[path[-1]] is not None)
        )

    roots_df = find_roots(create_nodes_df(spark, parents), "id", "boss")
    assert_same_rows(
        roots_df.collect(), [(node, *compute_expected_root(node)) for node in parents]
    )


@pytest.mark.parametrize("parents", HIERARCHY_CASES.values(), ids=HIERARCHY_CASES)
def test_sum_descendants_matches_reference_traversal(spark, parents):
    nodes_df = create_nodes_df(spark, parents)
    headcount, payroll = Counter(), Counter()
    for node, _, pay in nodes_df.collect():
        for ancestor in walk_ancestors(node, parents)[0][1:]:
            headcount[ancestor] += 1
            payroll[ancestor] += pay or 0

    totals_df = sum_descendants(nodes_df, "id", "boss", heads=lit(1), payroll="pay")
    child_counts = Counter(parent for node, parent in parents.items() if parent != node)
    assert_same_rows(
        totals_df.collect(),
        [
            (node, child_counts[node], headcount[node], payroll[node])
            for node in parents
        ],
    )
