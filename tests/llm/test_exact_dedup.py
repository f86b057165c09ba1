"""Tests for exact deduplication against the reference SQL query."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from doseledger.llm import exact_dedup, queries
from doseledger.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.compare import assert_results_equal, collect_rows
from tests.llm import corpora


def run_reference_dedup(df):
    return (
        duckdb.from_arrow(df.toArrow())
        .query("documents", queries.EXACT_DEDUP_SQL)
        .to_arrow_table()
    )


@pytest.fixture(scope="module")
def copies(spark):
    """Return a skewed corpus where about half the rows share one text, so its group spans several range partitions."""
    rng = random.Random(1)
    texts = [
        rng.choice(["Same start, hot text", f"same start, hot text {n % 60}"])
        for n in range(400)
    ]
    return corpora.documents(spark, [*enumerate(texts), *corpora.edge_case_texts()])


def test_query_matches_reference_sql(spark, small_sample):
    assert_results_equal(
        queries.exact_dedup(spark, small_sample),
        run_reference_dedup(queries.read_table(spark, small_sample, "documents")),
    )


def test_groups_duplicates_across_range_partitions(copies):
    assert_results_equal(
        exact_duplicates(copies, keep="largest"), run_reference_dedup(copies)
    )


def test_prefix_and_hash_collisions_do_not_merge_distinct_texts(copies, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_stem", lambda content: F.lit("alike"))
    assert_results_equal(
        exact_duplicates(copies, keep="largest"), run_reference_dedup(copies)
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    df = corpora.with_conflicting_columns(
        corpora.documents(spark, corpora.edge_case_ids("Copy"))
    )
    deduplicated = drop_exact_duplicates(df)
    expected = [
        (1, "Copy"),
        (2, "something else"),
        (None, "nothing alike"),
        (None, None),
    ]
    assert (
        sorted(collect_rows(deduplicated.select("doc_id", "text")), key=str) == expected
    )
    assert deduplicated.columns == df.columns
    corpora.assert_extra_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(corpora.documents(spark, [])).isEmpty()
