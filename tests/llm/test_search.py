"""Tests for BM25 search against brute-force scoring of every document."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex

from doseledger.llm import queries
from doseledger.llm.block_max import ShardSearcher, build_shard
from doseledger.llm.search import build_index
from doseledger.llm.words import count_words
from tests.compare import collect_rows
from tests.llm import corpora


def words_of(text: str | None) -> Counter:
    return Counter(
        word.lower() for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "")
    )


def brute_force(
    texts: corpora.Texts, query_texts: corpora.Texts, k: int
) -> list[tuple]:
    doc_term_counts = [words_of(text) for _, text in texts]
    mean_length = sum(term_counts.total() for term_counts in doc_term_counts) / len(
        doc_term_counts
    )
    inverted_index = defaultdict(list)
    for row, term_counts in enumerate(doc_term_counts):
        length_norm = 1.2 * (0.25 + 0.75 * term_counts.total() / mean_length)
        for term, tf in term_counts.items():
            inverted_index[term].append((row, tf * 2.2 / (tf + length_norm)))
    results = []
    for query_id, query in query_texts:
        scores = Counter()
        for postings in (inverted_index[term] for term in words_of(query)):
            for row, impact in postings:
                scores[row] += impact * math.log(
                    1 + (len(texts) - len(postings) + 0.5) / (len(postings) + 0.5)
                )
        top_k = sorted(
            (-round(score, 9), texts[row][0]) for row, score in scores.items()
        )[:k]
        results += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_k, start=1)
        ]
    return sorted(results)


def assert_equal_hits(result, expected: list[tuple]) -> None:
    actual = sorted(collect_rows(result))
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx([hit[3] for hit in expected])


def test_query_matches_brute_force(spark, medium_sample):
    texts = corpora.sample_texts(medium_sample)
    query_texts = [(doc_id, text) for doc_id, text in texts if doc_id % 50 == 0]
    assert_equal_hits(
        queries.bm25_search(spark, medium_sample), brute_force(texts, query_texts, 10)
    )


def test_results_merge_exactly_across_shards_waves_and_blocks_with_ties_and_edge_cases(
    spark,
):
    rng = random.Random(8)
    duplicate_text = corpora.generate_text(rng, 40)
    texts = [
        rng.choice(
            [duplicate_text, *[corpora.generate_text(rng, rng.randrange(1, 80))] * 2]
        )
        for _ in range(900)
    ]
    texts = [*enumerate(texts, start=10), *corpora.edge_case_texts()]
    rng.shuffle(texts)
    query_texts = [*texts[:25], (-1, "unheard-of"), (-2, "NOTHING, something!")]
    query_texts += [(-9 - doc_id, text) for doc_id, text in corpora.edge_case_texts()]
    texts += corpora.edge_case_ids(duplicate_text)
    index = build_index(
        corpora.with_conflicting_columns(corpora.documents(spark, texts)),
        shard_bytes=3000,
    )
    assert len(index._waves()) > 1
    result = index.search(
        corpora.documents(spark, query_texts).toDF("query_id", "text"),
        k=5,
        block_terms=3000,
    )
    assert_equal_hits(
        result,
        brute_force([row for row in texts if row[0] is not None], query_texts, 5),
    )


def test_pruning_skips_most_documents():
    rng = random.Random(9)
    word_counts = count_words(
        pa.array(
            [corpora.generate_text(rng, 60, vocabulary=50_000) for _ in range(4000)]
        )
    )
    shard = build_shard(np.arange(4000), [word_counts])
    searcher = ShardSearcher(
        shard, np.log(4000 / shard["df"].flatten().to_numpy()) * 2**30, 60, 1.2, 0.75
    )
    assert searcher.search(word_counts.term[word_counts.row == 7], 10, 0.5)[0][0] == 7
    assert searcher.evaluated < 1000


def test_empty_input_returns_no_rows(spark):
    queries_df = corpora.documents(spark, [(1, "anything")]).toDF("query_id", "text")
    assert build_index(corpora.documents(spark, [])).search(queries_df).isEmpty()
