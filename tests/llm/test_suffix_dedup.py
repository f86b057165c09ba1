"""Tests for suffix arrays against naive sorting, and substring deduplication against brute-force window counts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doseledger.llm import queries
from doseledger.llm.suffix_arrays import permuted_lcp_array, suffix_array
from doseledger.llm.suffix_dedup import remove_repeated_strings
from tests.compare import collect_rows
from tests.llm import corpora


def brute_force(texts: corpora.Texts, length: int) -> list[tuple]:
    """Return each document's ID, size in bytes, removed spans and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    window_counts = Counter(
        data[i : i + length]
        for _, data in encoded
        for i in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_equals_brute_force(result, texts: corpora.Texts, length: int) -> None:
    actual = collect_rows(
        result.select("doc_id", "n_bytes", "removed_spans", "kept_bytes")
    )
    assert Counter(actual) == Counter(brute_force(texts, length))


@settings(max_examples=300)
@given(
    st.binary(max_size=40)
    | st.lists(st.sampled_from([b"a", b"ab", b"aab", b"\0"]), max_size=60).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *suffix_order], suffix_order)
    ]
    assert permuted_lcp_array(data, suffix_order)[suffix_order].tolist() == expected


def test_query_matches_brute_force(spark, small_sample):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            spans,
        )
        for doc_id, size, spans, kept_bytes in brute_force(
            corpora.sample_texts(small_sample), 200
        )
    ]
    assert sorted(
        collect_rows(queries.suffix_array_dedup(spark, small_sample))
    ) == sorted(expected)


@pytest.mark.parametrize(("length", "crowd"), [(40, 3), (12, 256)])
def test_finds_cross_shard_and_high_frequency_duplicates(spark, length, crowd):
    rng = random.Random(5)
    passages = [
        corpora.generate_text(rng, 30)[:size]
        for size in (length - 9, length - 2, length, length + 1, 3 * length)
    ]
    texts = [
        *[
            f"{rng.random()}{rng.choice(passages)}{corpora.generate_text(rng, 6)}"
            for _ in range(150)
        ],
        *[
            "".join(rng.choices("ab", [9, 1], k=rng.randrange(3 * length)))
            for _ in range(60)
        ],
        *["q" * length, "r" * (length + 1), "xyz" * 400],
    ]
    texts = [*enumerate(texts), *corpora.edge_case_texts()]
    result = remove_repeated_strings(
        corpora.documents(spark, texts), length, shard_bytes=50_000, crowd=crowd
    )
    assert_equals_brute_force(result, texts, length)


def test_ignores_ids_and_extra_columns_and_replaces_split_utf8_characters(spark):
    texts = [
        *corpora.edge_case_ids("a repeated passage"),
        (3, "0123456789é!"),
        (4, "0123456789è?"),
    ]
    result = remove_repeated_strings(
        corpora.with_conflicting_columns(corpora.documents(spark, texts)), 10
    )
    assert_equals_brute_force(result, texts, 10)
    assert {(3, "�!"), (None, None), (1, "")} <= set(
        collect_rows(result.select("doc_id", "text"))
    )
    corpora.assert_extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(corpora.documents(spark, [])).isEmpty()
