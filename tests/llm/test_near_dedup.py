"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from doseledger.llm import near_dedup, queries
from doseledger.llm.near_dedup import drop_near_duplicates, near_duplicates
from doseledger.llm.odd_sketch import Sketcher, estimated_similarity, sketch_distances
from tests.compare import collect_rows
from tests.llm import corpora
from tests.test_operators import reference_connected_components


def brute_force(texts: corpora.Texts, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 180 * len(shingles[a] & shingles[b])
        >= 80 * (len(shingles[a]) + len(shingles[b]))
    ]
    component_ids = reference_connected_components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def test_query_matches_brute_force(spark, small_sample):
    expected = brute_force(corpora.sample_texts(small_sample), 4)
    assert (
        sorted(collect_rows(queries.minhash_near_dedup(spark, small_sample)))
        == expected
    )


def test_large_buckets_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_SHINGLES_PER_SLICE", 5000)
    rng = random.Random(2)
    base = corpora.generate_text(rng, 120)
    passage = corpora.generate_text(rng, 90)
    chain = [corpora.generate_text(rng, 100)]
    for _ in range(12):
        chain.append(corpora.apply_random_edits(rng, chain[-1], 2))
    unique_words = [f"n{i}" for i in range(104)]
    texts = [
        *[
            corpora.apply_random_edits(rng, base, rng.randrange(1, 5))
            for _ in range(120)
        ],
        *[
            f"{passage} {corpora.generate_text(rng, rng.randrange(5, 60))}"
            for _ in range(60)
        ],
        *chain * 2,
        *[" ".join(unique_words[:length]) for length in (104, 84, 67)],
    ]
    rng.shuffle(texts)
    texts = [*enumerate(texts), *corpora.edge_case_texts()]
    assert sorted(
        collect_rows(near_duplicates(corpora.documents(spark, texts), block=2))
    ) == brute_force(texts, 5)


def test_large_buckets_of_near_duplicates_or_shared_passages_skip_tiling(
    spark, monkeypatch
):
    tile_inputs = []
    original_tiles = near_dedup._tiles
    monkeypatch.setattr(
        near_dedup,
        "_tiles",
        lambda members, side: tile_inputs.append(members)
        or original_tiles(members, side),
    )
    rng = random.Random(3)
    base = corpora.generate_text(rng, 300)
    passage = corpora.generate_text(rng, 100)
    texts = [corpora.apply_random_edits(rng, base, 2) for _ in range(1000)]
    texts += [f"{passage} {corpora.generate_text(rng, 50)}" for _ in range(1000)]
    result = near_duplicates(corpora.documents(spark, list(enumerate(texts))))
    assert sorted(collect_rows(result.select("component_id"))) == [(0,)] * 1000 + list(
        zip(range(1000, 2000))
    )
    assert tile_inputs[0].filter("only").isEmpty()
    assert (
        max(size for _, size in collect_rows(tile_inputs[0].groupBy("cell").count()))
        < 100
    )


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.98])
def test_sketches_estimate_high_similarities(similarity):
    sketcher = Sketcher(5, 0.8)
    n_shared = round(1000 * similarity)
    hashes = np.random.default_rng(4).integers(2**64, size=(200, 1000), dtype=np.uint64)
    distances = sketch_distances(
        sketcher.sign(hashes)[1], sketcher.sign(hashes[:, :n_shared])[1]
    )
    assert (
        np.abs(estimated_similarity(distances) - similarity).mean()
        < 0.07 * (1 - similarity) ** 0.5
    )
    assert distances.max() <= sketcher.max_distance


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark):
    df = corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.edge_case_ids("a b c d e f"))
    )
    deduped_df = drop_near_duplicates(df)
    expected = [
        (1, "a b c d e f"),
        (2, "something else"),
        (None, "nothing alike"),
        (None, None),
    ]
    assert (
        sorted(collect_rows(deduped_df.select("doc_id", "text")), key=str) == expected
    )
    corpora.assert_extra_columns_preserved(deduped_df)
