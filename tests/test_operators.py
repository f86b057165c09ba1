"""Test generic operators against brute-force references on high-degree nodes, long chains and oversized blocks."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, combinations_with_replacement, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from doseledger.operators import id_set, overlap
from doseledger.operators.blocking import candidate_pairs
from doseledger.operators.components import label_components
from doseledger.operators.edit_distance import similar_texts
from doseledger.operators.joins import null_safe_join
from doseledger.operators.overlap import overlap_links
from doseledger.operators.pivot import zero_filled_counts, pivot_in_chunks
from doseledger.operators.ranking import keep_first, rank_descending
from tests.compare import assert_results_equal, collect_rows
from tests.records import make_dataframe


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        curr_row = [i]
        for j, right_char in enumerate(right):
            curr_row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(1)
    nodes = rng.sample([f"n{i}" for i in range(400)], 400)
    chain_edges = pairwise(nodes[:120])
    star_edges = [(nodes[120], node) for node in nodes[120:250]]
    edges = [
        *chain_edges,
        *star_edges,
        *[tuple(rng.choices(nodes[250:], k=2)) for _ in range(70)],
    ]
    components_df = label_components(
        make_dataframe(spark, "id string", list(zip(nodes))),
        make_dataframe(spark, "a string, b string", edges),
        "id",
        "label",
    )
    assert sorted(collect_rows(components_df)) == sorted(
        reference_connected_components(nodes, edges).items()
    )


@pytest.mark.parametrize(("max_edits", "crowded_above"), [(2, 1000), (2, 5), (1, 5)])
def test_similar_texts_finds_all_pairs_within_edit_distance(
    spark, max_edits, crowded_above
):
    rng = random.Random(2)
    words = sorted(
        {
            "".join(rng.choices("abé😀", [4, 4, 1, 1], k=rng.randrange(11)))
            for _ in range(260)
        }
    )
    blocks = {"crowded": words, "small": words[:4]}
    df = make_dataframe(
        spark,
        "block string, text string",
        [(block, word) for block in blocks for word in blocks[block]],
    )
    pairs = [
        (block, *pair)
        for block in blocks
        for pair in combinations_with_replacement(blocks[block], 2)
    ]
    expected = [
        (block, a, b, distance)
        for block, a, b in pairs
        if (distance := edit_distance(a, b)) <= max_edits
    ]
    assert sorted(collect_rows(similar_texts(df, max_edits, crowded_above))) == expected


@pytest.mark.parametrize("popular_above", [1000, 6, 1])
def test_overlap_links_produce_same_components_as_brute_force(spark, popular_above):
    rng, members = random.Random(3), defaultdict(set)
    for i in range(90):
        group_members = [f"m{i // 3}-{j}" for j in range(12)]
        members[f"s{i}"].update(rng.sample(group_members, rng.randrange(1, 8)))
        members[f"s{i}"].update(f"own{i}-{j}" for j in range(rng.choice([0, 0, 30])))
        members[f"s{i}"].update(rng.sample("ABCDEF", rng.choice([0, 1, 1, 2, 3, 4])))
    reference_edges = {
        (a, b)
        for a, b in combinations(sorted(members), 2)
        if len(members[a] & members[b])
        >= max(3, len(members[a]) / 5, len(members[b]) / 5)
    }
    df = make_dataframe(
        spark,
        "id string, member string",
        [(set_id, member) for set_id in members for member in members[set_id]],
    )
    actual_edges = {
        tuple(sorted(edge))
        for edge in collect_rows(overlap_links(df, 3, Fraction(1, 5), popular_above))
    }
    assert actual_edges <= reference_edges
    assert reference_connected_components(
        members, actual_edges
    ) == reference_connected_components(members, reference_edges)


def test_candidate_pair_count_stays_linear_when_all_sets_share_placeholders(
    spark, monkeypatch
):
    candidate_counts = []
    original_confirmed = overlap._confirmed
    monkeypatch.setattr(
        overlap,
        "_confirmed",
        lambda *args: candidate_counts.append(args[0].count())
        or original_confirmed(*args),
    )
    unique_df = spark.range(2000).selectExpr(
        "id", "explode(sequence(1, if(id % 2 = 0, 5, 40))) AS place"
    )
    shared_df = spark.range(2000).selectExpr(
        "id", "explode(array('X', 'Y', 'Z', concat('popular', id % 47)))"
    )
    edges_df = overlap_links(
        unique_df.selectExpr("id", "concat(id, '-', place)").union(shared_df),
        3,
        Fraction(1, 10),
    )
    assert reference_connected_components(range(2000), collect_rows(edges_df)) == {
        i: i % 2 * i for i in range(2000)
    }
    assert sum(candidate_counts) < 30 * 2000


@pytest.mark.parametrize("size", [10, 33, 5000])
def test_candidate_pairs_include_name_typo_regardless_of_block_size(spark, size):
    rng = random.Random(5)
    unrelated_records = [
        (f"id{i}", "".join(rng.choices("abcdefghijklmnop", k=14)))
        for i in range(size - 2)
    ]
    records = [("a", "katherine smith"), ("b", "katharine smith"), *unrelated_records]
    records_df = make_dataframe(spark, "id string, name string", records)
    records_df = records_df.selectExpr(
        "*", "'2000-01-01' AS born", "string(NULL) AS card"
    )
    pairs_df = candidate_pairs(records_df, F.col("name"), [["born"]], [["card"]])
    assert collect_rows(pairs_df.selectExpr("a.id a", "b.id b")) == [("a", "b")]


@pytest.mark.parametrize("most_listed", [300, 3])
def test_id_set_filter_and_join_return_same_rows(spark, monkeypatch, most_listed):
    monkeypatch.setattr(id_set, "MOST_LISTED", most_listed)
    df = spark.range(-1, 10_000).selectExpr("id", "string(nullif(id, -1)) AS key")
    selected_ids = id_set.IdSet(df.filter("key IS NULL OR id % 100 = 0").select("key"))
    assert_results_equal(selected_ids.narrow(df, "key"), df.filter("id % 100 = 0"))


def test_deduplication_and_join_are_null_safe(spark):
    df = make_dataframe(
        spark, "key string, value int", [(None, 2), (None, 1), ("a", 3), ("a", 3)]
    )
    deduplicated_df = keep_first(df, ["key"], ["value"])
    assert sorted(collect_rows(deduplicated_df), key=str) == [("a", 3), (None, 1)]
    assert (
        null_safe_join(df, deduplicated_df.toDF("key", "first"), ["key"]).count() == 4
    )


def test_rank_descending_matches_window_rank(spark):
    df = spark.range(200).selectExpr(
        "id", "nullif(id % 3, 0) AS team", "id * id % 11 AS score"
    )
    team_window = Window.partitionBy("team")
    expected_df = df.withColumns(
        {
            "rank": F.rank().over(team_window.orderBy(F.desc("score"))).cast("bigint"),
            "group_size": F.count("*").over(team_window),
            "group_score": F.sum("score").over(team_window),
        }
    )
    assert_results_equal(
        rank_descending(df, ["team"], "score", ["score"]).select(expected_df.columns),
        expected_df,
    )


def test_pivot_assigns_unique_column_name_to_each_label(spark):
    labels = ["", "MMR", "a.b", "mmr", "month"]
    cells = [(1, label, 5) for label in labels] + [
        (2, "MMR", 1),
        (2, "MMR", 2),
        (3, None, 9),
    ]
    cells = zero_filled_counts(
        make_dataframe(spark, "month int, label string, n bigint", cells),
        "month",
        "label",
        "n",
    )
    (pivoted_df,) = pivot_in_chunks(cells, "month", "label", "n")
    assert pivoted_df.columns == ["month", "blank", "MMR", "a_b", "mmr_2", "month_2"]
    assert sorted(collect_rows(pivoted_df)) == [(1, 5, 5, 5, 5, 5), (2, 0, 3, 0, 0, 0)]
    chunks = list(pivot_in_chunks(cells, "month", "label", "n", width=3))
    assert [
        field.metadata["label"] for chunk in chunks for field in chunk.schema[1:]
    ] == labels
    assert [sorted(collect_rows(chunk)) for chunk in chunks] == [
        [(1, 5, 5, 5), (2, 0, 3, 0)],
        [(1, 5, 5), (2, 0, 0)],
    ]


def test_zero_filled_counts_handles_high_cardinality_labels(spark):
    df = spark.range(10_001).selectExpr(
        "id % 3 AS month", "string(id) AS label", "2L AS n"
    )
    assert collect_rows(
        zero_filled_counts(df, "month", "label", "n").selectExpr("count(n)", "sum(n)")
    ) == [(30_003, 20_002)]
