"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from doseledger.llm import queries
from doseledger.llm.byte_pairs import BacktrackingEncoder
from doseledger.llm.tokenizer import SPLIT_PATTERN, read_ranks
from tests.compare import collect_rows
from tests.llm import corpora
from tests.records import make_dataframe


def load_ranks(file_name: str = queries.VOCABULARY_FILE) -> dict[bytes, int]:
    return read_ranks(Path(os.environ["TOKENIZER_DIR"], file_name))


def build_reference_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    return tiktoken.Encoding(
        "compared", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    "name", [queries.VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_backtracking_encoder_matches_tiktoken(name):
    rng, ranks = random.Random(10), load_ranks(name)
    encoder = BacktrackingEncoder(ranks)
    reference_encode = build_reference_encoder(ranks, r"(?s).+")
    tokens = [token.decode(errors="ignore") for token in ranks]
    alphabets = [tokens, "ab", "=-. ", "0123", "etaoinsh", "é漢😀ß"]
    pieces = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 30)))
        for _ in range(6000)
    ]
    for piece in [*pieces, "a" * 50_001, "-" * 5001]:
        assert encoder.encode(piece.encode()) == reference_encode(piece)


def test_rejects_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="not a merge"):
        BacktrackingEncoder({b"a": 0, b"b": 1, b"aba": 2})


def test_query_digests_match_tiktoken(spark, small_sample):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    reference_encode = build_reference_encoder(load_ranks())
    encoded = [
        (doc_id, text, reference_encode(text))
        for doc_id, text in corpora.sample_texts(small_sample)
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert sorted(
        collect_rows(queries.byte_pair_tokens(spark, small_sample))
    ) == sorted(expected)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    unicode_text = "".join(
        f"a{chr(code_point)} {chr(code_point)}1" for code_point in range(0x800)
    )
    texts = [
        *corpora.edge_case_texts(),
        *corpora.edge_case_ids("it's <|endoftext|>  I'LL\r\n\n  ﻿"),
        (3, unicode_text),
    ]
    tokenizer = queries.standard_tokenizer(spark)
    reference_encode = build_reference_encoder(load_ranks())
    encoded_df = corpora.documents(spark, texts).select(
        "text", tokenizer.encode(F.col("text")).alias("ids")
    )
    actual = collect_rows(
        encoded_df.withColumn("decoded", tokenizer.decode(F.col("ids")))
    )
    assert actual == [
        (text, tuple(reference_encode(text or "")), (text or "").encode())
        for _, text in texts
    ]


def test_null_and_unknown_ids_decode_to_null(spark):
    ids_df = make_dataframe(
        spark,
        "ids array<int>",
        [([64, 65],), (None,), ([64, None],), ([-1],), ([10**6],), ([],)],
    )
    decoded = collect_rows(
        ids_df.select(queries.standard_tokenizer(spark).decode(F.col("ids")))
    )
    assert decoded == [(b"ab",), *[(None,)] * 4, (b"",)]
