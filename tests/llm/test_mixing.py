"""Tests for source mixing targets, quotas and shard assignment."""

import random
from collections import Counter

import numpy as np
import pytest

from doseledger.llm import mixing, queries
from doseledger.llm.mixing import (
    mix_sources,
    named_weights,
    cyclic_weights,
    split_quotas,
)
from tests.compare import assert_results_equal, collect_rows
from tests.llm import corpora
from tests.records import make_dataframe

SCHEMA = "doc_id long, text string, source string"


def assert_near_targets(usage_df) -> None:
    usage_pdf = usage_df.toArrow().to_pandas()
    assert usage_pdf.taken.between(0, 3 * usage_pdf["size"]).all()
    for _, group in usage_pdf.groupby("source", dropna=False):
        assert set(group.source_size) == {group["size"].sum()}
        assert abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2


def test_query_allocates_all_words_by_cyclic_weights(spark, small_sample):
    usage_df = queries.source_mix(spark, small_sample)
    sizes = sorted(
        (doc_id, len(text.encode().split()))
        for doc_id, text in corpora.sample_texts(small_sample)
    )
    assert sorted(collect_rows(usage_df.select("doc_id", "size"))) == sizes
    targets = dict(collect_rows(usage_df.select("source", "target").distinct()))
    assert sum(targets.values()) == pytest.approx(sum(size for _, size in sizes))
    assert_near_targets(usage_df)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_SOURCE_GROUPS", 2)
    doc_counts = {"B": 80, "a": 1, "é": 9, "😀": 8, None: 2}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    df = make_dataframe(
        spark,
        SCHEMA,
        [(doc_id, "w w " * 10, source) for doc_id, source in enumerate(sources)],
    )
    usage_df = mix_sources(df, cyclic_weights([1, 2, 3]), block_words=25).usage()
    targets = dict(collect_rows(usage_df.select("source", "target").distinct()))
    assert targets == {"B": 400, "a": 30, "é": 270, "😀": 240, None: 60}
    assert_near_targets(usage_df)
    assert_results_equal(
        mix_sources(
            df.repartition(4), cyclic_weights([1, 2, 3]), block_words=25
        ).usage(),
        usage_df,
    )


def test_each_block_is_sampled_once_and_shards_are_balanced_and_shuffled(spark):
    rng = random.Random(7)
    df = make_dataframe(
        spark,
        SCHEMA,
        [(doc_id, "a b c d", rng.choice("aaabbc")) for doc_id in range(1200)],
    )
    mix = mix_sources(
        df, named_weights({"a": 1, "b": 3}), share=0.5, block_words=8, min_shards=7
    )
    blocks = collect_rows(mix.takes.groupBy("source", "block", "shard").count())
    assert sorted(block[:2] for block in blocks) == [
        *zip("a" * 75, range(75)),
        *zip("b" * 225, range(225)),
    ]
    assert sorted(Counter(block[2] for block in blocks).values()) == [42, *[43] * 6]
    mixed_rows = collect_rows(mix.documents(with_shard=True).select("source", "shard"))
    source_order = [source for source, shard in mixed_rows if shard == 0]
    assert sum(prev != curr for prev, curr in zip(source_order, source_order[1:])) > 10


def test_split_quotas_preserves_totals_and_matches_global_shuffle_distribution():
    quotas = [np.array([300, 100]), np.array([600])]
    totals = np.array([400, 600])
    first_source_counts = []
    for seed in range(300):
        splits = [
            [counts for _, counts in split_quotas(totals, g, quotas[g], range(5), seed)]
            for g in (0, 1)
        ]
        allocation = np.hstack(splits)
        assert allocation.sum(axis=0).tolist() == [300, 100, 600] and set(
            allocation.sum(axis=1)
        ) == {200}
        first_source_counts.append(allocation[3, 0])
    assert np.mean(first_source_counts) == pytest.approx(60, abs=1.5)
    assert np.var(first_source_counts) == pytest.approx(
        200 * 0.3 * 0.7 * 800 / 999, rel=0.3
    )


def test_keeps_edge_case_rows_and_drops_blank_documents(spark):
    texts = [*corpora.edge_case_ids("a copy"), *corpora.edge_case_texts()]
    df = corpora.with_conflicting_columns(
        make_dataframe(spark, SCHEMA, [(*row, None) for row in texts])
    )
    mixed_df = mix_sources(df, named_weights({None: 1})).documents()
    assert Counter(collect_rows(mixed_df.select("doc_id", "text"))) == Counter(
        row for row in texts if (row[1] or "").strip()
    )
    assert mixed_df.columns == df.columns
    corpora.assert_extra_columns_preserved(mixed_df)
