"""Byte-level BPE encoding and decoding as column expressions, producing the same token ids as tiktoken."""

import base64
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from doseledger.llm.batches import chunk_by_size, text_slices
from doseledger.llm.byte_pairs import BacktrackingEncoder

# Pre-tokenization pattern for byte-level vocabularies. Each matched piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 64
_IDS_PER_SLICE = 2**20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a ``.tiktoken`` file, which has one Base64 token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return {token: rank for token, rank in ranks.items() if token}


class BytePairTokenizer:
    """Encodes and decodes row by row, without a shuffle. Document ids, duplicate rows and other columns have no effect.

    The fixed-size vocabulary is broadcast once.
    """

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._shared = spark.sparkContext.broadcast({"vocabulary": (ranks, pattern)})

    def encode(self, text: Column) -> Column:
        """Encode text as token ids, or an empty array for null or empty text. Special tokens are treated as plain text."""
        return self._applied(_Codec.encode, "array<int>", _to_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        return self._applied(_Codec.decode, "binary", ids.cast("array<int>"))

    def round_trip(self, text: Column) -> Column:
        """Return a text's token ``ids`` and their ``decoded`` bytes, using one Python worker per task instead of two."""
        return self._applied(
            _Codec.round_trip, "ids array<int>, decoded binary", _to_valid_utf8(text)
        )

    def _applied(
        self,
        codec_method: Callable[..., Iterator[pa.Array]],
        return_type: str,
        column: Column,
    ) -> Column:
        broadcast_state = self._shared

        @F.arrow_udf(return_type)
        def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Python workers keep broadcast values between tasks, so the codec and its cache are reused too.
            if "codec" not in broadcast_state.value:
                broadcast_state.value["codec"] = _Codec(
                    *broadcast_state.value["vocabulary"]
                )
            for batch in batches:
                yield from codec_method(broadcast_state.value["codec"], batch)

        # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for each reference to its result.
        return apply_codec.asNondeterministic()(column)


def _to_valid_utf8(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


class _Codec(dict):
    """Maps a piece to its token ids as packed 32-bit integers. Uses a bounded cache, as most pieces are common words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._encoder = BacktrackingEncoder(ranks)
        self._split = regex.compile(pattern).findall
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_rank) + 1
        self._spelling = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self._unknown + 1)], pa.binary()
        )

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._encoder.encode(piece.encode())).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids

    def encode(self, batch: pa.Array) -> Iterator[pa.Array]:
        for texts in text_slices([batch]):
            rows = [
                b"".join(map(self.__getitem__, self._split(text)))
                for text in texts.to_pylist()
            ]
            offsets = np.cumsum([0, *map(len, rows)]) // 4
            yield pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.frombuffer(b"".join(rows), np.int32)
            )

    def decode(self, batch: pa.Array) -> Iterator[pa.Array]:
        sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
        for chunk in chunk_by_size(sizes, _IDS_PER_SLICE):
            flat_ids = (
                batch[chunk]
                .flatten()
                .fill_null(self._unknown)
                .to_numpy()
                .astype(np.uint32)
            )
            offsets = np.append(0, np.cumsum(sizes[chunk])).astype(np.int32)
            token_bytes = self._spelling.take(np.minimum(flat_ids, self._unknown))
            yield pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, token_bytes, mask=batch[chunk].is_null()
                ),
                b"",
            )

    def round_trip(self, batch: pa.Array) -> Iterator[pa.Array]:
        for ids in self.encode(batch):
            yield pa.StructArray.from_arrays(
                [ids, pa.concat_arrays(self.decode(ids))], ["ids", "decoded"]
            )
