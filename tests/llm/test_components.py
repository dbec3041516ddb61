"""Test union-find and tiled pairwise comparison against sequential reference implementations."""

from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from mandilake.llm.tiles import UnionFind, compare_in_tiles
from mandilake.operators.components import find_roots
from tests.llm.corpora import label_connected_components, table


def test_find_roots_handles_shuffled_chain_star_and_self_loops(spark):
    chain = Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    roots = dict(find_roots(table(spark, edges, a=pa.int64(), b=pa.int64())).collect())
    assert roots == {
        node: root
        for node, root in enumerate(label_connected_components(200, edges))
        if root != node
    }


def test_union_find_merges_components_across_batches():
    edges = np.random.default_rng(0).integers(0, 300, (260, 2))
    union_find = UnionFind(300)
    for batch in np.array_split(edges, 4):
        union_find.link(*batch.T)
    assert union_find.root.tolist() == label_connected_components(300, edges.tolist())


@pytest.mark.parametrize("first_passive", [100, 20])
def test_splits_skewed_cell_and_compares_each_required_pair_once(spark, first_passive):
    def list_pairs(left, right):
        left_ids = left["node"].to_pylist()
        right_ids = right["node"].to_pylist()
        pairs = [
            sorted(pair)
            for pair in (
                combinations(left_ids, 2)
                if left is right
                else product(left_ids, right_ids)
            )
        ]
        sizes = pa.array([max(len(left_ids), len(right_ids))] * len(pairs), pa.int64())
        return pa.table({"pair": pa.array(pairs, pa.list_(pa.int64())), "block": sizes})

    members = table(
        spark,
        [(min(node, 3), node) for node in range(63)],
        cell=pa.int64(),
        node=pa.int64(),
    )
    members, is_passive = members.select("cell", "node"), members.node >= first_passive
    result = compare_in_tiles(
        members, 10, list_pairs, "pair array<long>, block long", is_passive
    ).collect()
    expected_pairs = [
        pair for pair in combinations(range(3, 63), 2) if pair[0] < first_passive
    ]
    assert sorted(tuple(row.pair) for row in result) == expected_pairs
    assert max(row.block for row in result) <= 20
