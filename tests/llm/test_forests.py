"""Tests for root finding by pointer jumping, checked against a recursive tree traversal."""

import random

from doseledger.llm.forests import find_roots
from tests.compare import collect_rows
from tests.records import make_dataframe


def test_finds_roots_of_chains_stars_and_random_trees(spark):
    rng = random.Random(21)
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {node: 100 for node in range(101, 400)}
    parents |= {node: rng.randrange(1000, node) for node in range(1005, 1500)}

    def find_expected_root(node: int) -> int:
        return find_expected_root(parents[node]) if node in parents else node

    roots = find_roots(
        make_dataframe(spark, "node long, parent long", list(parents.items()))
    )
    assert sorted(collect_rows(roots)) == [
        (node, find_expected_root(node)) for node in parents
    ]


def test_forest_without_edges_returns_no_rows(spark):
    assert find_roots(make_dataframe(spark, "node long, parent long", [])).isEmpty()
