import random
from collections import Counter
from itertools import pairwise

import pytest

from slipcast.operators.graphs import connected_groups, compute_subtree_sums, find_roots
from slipcast.sources.scratch import create_small_df
from tests.support import assert_same_rows


def shuffled(ids):
    return random.Random(1).sample(ids, len(ids))


def make_chain(ids, last_parent):
    """Return a child-to-parent mapping that links each ID to the next, and the last ID to ``last_parent``."""
    return dict(pairwise([*ids, last_parent]))


def make_cycle(ids):
    return make_chain(ids, ids[0])


PARENTS = {
    "no links": {1: None, 2: 99},
    "long chain": make_chain(shuffled(range(300)), None),
    "short loops": {
        **make_cycle([1]),
        **make_cycle([2, 3]),
        **make_cycle([4, 5, 6, 7]),
        8: 1,
        9: 5,
        10: None,
    },
    "long loop": make_cycle(shuffled(range(-50, 50))),
    "long tail into a loop": {
        **make_cycle([100, 101, 102]),
        **make_chain(list(range(70)), 101),
    },
    "one parent of many": {
        0: None,
        1: 0,
        **dict.fromkeys(range(2, 200), 1),
        **make_chain(list(range(200, 209)), 5),
    },
}


def get_ancestors(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("shape", PARENTS)
def test_roots_and_subtree_sums_match_naive_traversal(spark, shape):
    parents = PARENTS[shape]
    nodes_df = create_small_df(
        spark, parents.items(), "id bigint, parent bigint"
    ).selectExpr("*", "id * id - 9 AS amount")
    expected_roots, expected_sums = [], Counter()
    for node in parents:
        path = get_ancestors(parents, node)
        expected_roots.append(
            (node, None, None)
            if parents[path[-1]] in parents
            else (node, path[-1], len(path) - 1)
        )
        expected_sums.update(dict.fromkeys(path, node * node - 9))

    assert_same_rows(find_roots(nodes_df).collect(), expected_roots)
    assert_same_rows(
        compute_subtree_sums(nodes_df, ["amount"]).collect(),
        list(expected_sums.items()),
    )


def test_subtree_overflow_raises_but_large_cycle_sum_does_not(spark):
    schema = "id bigint, parent bigint, amount bigint"
    overflow_df = create_small_df(
        spark, [(0, None, 0), (1, 0, 0), (2, 1, 2**62), (3, 2, 2**62)], schema
    )
    with pytest.raises(Exception, match="Overflow in the sums"):
        compute_subtree_sums(overflow_df, ["amount"]).filter("id = 0").collect()
    cycle_df = create_small_df(
        spark,
        [(node, parent, 2**60) for node, parent in make_cycle([1, 2, 3, 4, 5]).items()],
        schema,
    )
    assert {
        row.amount for row in compute_subtree_sums(cycle_df, ["amount"]).collect()
    } == {5 * 2**60}


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(list(pairwise(shuffled(range(200)))), id="path"),
        pytest.param(
            [(500, n) for n in range(-50, 100)] + [(7, 7), (600, 600), (3, 500)],
            id="hub",
        ),
        pytest.param(
            list(zip(*[iter(random.Random(2).choices(range(400), k=440))] * 2)),
            id="random",
        ),
    ],
)
def test_connected_components_match_naive_union_find(spark, edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*[components.get(node, ()) for node in edge])
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_groups(create_small_df(spark, edges, "a bigint, b bigint")).collect(),
        expected,
    )
