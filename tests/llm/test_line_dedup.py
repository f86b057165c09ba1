"""Tests for line-window deduplication against a sequential reference implementation."""

import random

from doseledger.llm import queries
from doseledger.llm.line_dedup import remove_repeated_lines
from tests.compare import collect_rows
from tests.llm import corpora

COMPARED_COLUMNS = ["doc_id", "n_lines", "n_removed", "text"]


def brute_force(texts: corpora.Texts) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts):
        lines, removed = (text or "").split("\n"), set()
        non_blank_indices = [
            index for index, line in enumerate(lines) if line.strip(" \t\r")
        ]
        for indices in zip(
            non_blank_indices, non_blank_indices[1:], non_blank_indices[2:]
        ):
            window = tuple(lines[index].strip(" \t\r") for index in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append((doc_id, len(lines), len(removed), text and deduped_text))
    return results


def test_query_matches_brute_force(spark, small_sample):
    actual = collect_rows(
        queries.line_dedup(spark, small_sample).select(COMPARED_COLUMNS)
    )
    assert sorted(actual) == brute_force(corpora.sample_texts(small_sample))


def test_overlapping_padded_and_blank_lines_match_brute_force(spark):
    rng = random.Random(6)
    lines = ["a", " a\r", "b", "ab", "c", "d", "é", "f", "", " "]
    texts = [
        "\n".join(rng.choices(lines, k=size))
        for size in [*[rng.randrange(12) for _ in range(150)], 30_000]
    ]
    texts = [*enumerate(texts), *corpora.edge_case_texts()]
    actual = collect_rows(
        remove_repeated_lines(corpora.documents(spark, texts[::-1])).select(
            COMPARED_COLUMNS
        )
    )
    assert sorted(actual) == brute_force(texts)


def test_duplicate_rows_count_once_and_null_ids_sort_last(spark):
    result = remove_repeated_lines(
        corpora.with_conflicting_columns(
            corpora.documents(spark, corpora.edge_case_ids("a\nb\nc"))
        )
    )
    actual = collect_rows(
        result.filter("n_lines = 3").select("doc_id", "text", "removed_spans")
    )
    assert sorted(actual, key=str) == [
        *[(1, "a\nb\nc", ())] * 2,
        (2, "", ((0, 3),)),
        (None, "", ((0, 3),)),
    ]
    assert result.count() == 7
    corpora.assert_extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(corpora.documents(spark, [])).isEmpty()
