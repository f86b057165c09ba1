"""Inverted index shards and vectorised block-max WAND search (Ding and Suel, 2011) within a shard."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doseledger.llm.words import TermCounts

SHARD_SCHEMA = "doc_ids array<long>, lengths array<long>, terms string, df array<int>, docs binary, tf binary"
_BLOCK_SIZE = 16
_LONG_LIST_THRESHOLD = 128
# Posting lists may lag while the sum of their upper bounds stays below this fraction of the threshold.
_LAGGING_SHARE = 0.8


def build_shard(doc_ids: np.ndarray, slices: Sequence[TermCounts]) -> pa.RecordBatch:
    """Build one ``SHARD_SCHEMA`` row, with ``df`` postings and their term frequencies per space-separated term."""
    encoded_terms = pa.concat_arrays(
        [part.terms for part in slices]
    ).dictionary_encode()
    term_offsets = np.cumsum([0, *[len(part.terms) for part in slices]])
    row_offsets = np.cumsum([0, *[len(part.lengths) for part in slices]])
    vocabulary = encoded_terms.dictionary
    term_id_map = encoded_terms.indices.to_numpy()
    term_ids = np.concatenate(
        [term_id_map[part.term + offset] for part, offset in zip(slices, term_offsets)]
    )
    docs = np.concatenate(
        [
            (part.row + offset).astype(np.uint16)
            for part, offset in zip(slices, row_offsets)
        ]
    )
    order = (
        np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
    )
    return pa.record_batch(
        {
            "doc_ids": [doc_ids],
            "lengths": [np.concatenate([part.lengths for part in slices])],
            "terms": pc.binary_join(
                pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary), " "
            ),
            "df": [np.bincount(term_ids, minlength=len(vocabulary)).astype(np.int32)],
            "docs": [docs[order].tobytes()],
            "tf": [
                np.concatenate([part.count.astype(np.uint32) for part in slices])[
                    order
                ].tobytes()
            ],
        }
    )


class ShardSearcher:
    """Searches one shard using BM25 term scores from corpus-wide statistics, with per-list and per-block maxima.

    WAND advances the cursors of rare terms and lets those of common terms lag, using only their upper bounds.
    A document is a pivot if its upper bound reaches the threshold, and is fully scored if its block-max bound does
    too. Here each cursor advances through a whole posting list at once, and the longest lists are stored densely to
    give lagging cursors random access. Each term score is rounded to an integer, so totals do not depend on
    summation order and identical texts get identical scores across shards.
    """

    def __init__(
        self,
        shard: pa.RecordBatch,
        idf: np.ndarray,
        mean_length: float,
        k1: float,
        b: float,
    ):
        self._doc_ids = shard["doc_ids"].flatten().to_numpy()
        df = shard["df"].flatten().to_numpy()
        offsets = np.append(0, np.cumsum(df))
        docs = np.frombuffer(shard["docs"][0].as_buffer(), np.uint16)
        tf = np.frombuffer(shard["tf"][0].as_buffer(), np.uint32)
        length_norm = k1 * (
            1 - b + b * shard["lengths"].flatten().to_numpy() / mean_length
        )
        term_scores = np.rint(
            tf / (length_norm.take(docs) + tf) * (idf * (k1 + 1)).repeat(df)
        )
        self._docs = _RaggedArray(docs, offsets)
        self._gains = _RaggedArray(term_scores, offsets)

        longest = np.argpartition(df, max(len(df) - _LONG_LIST_THRESHOLD, 0))[
            -_LONG_LIST_THRESHOLD:
        ]
        self._long_list = np.full(len(df), -1, np.int16)
        self._long_list[longest] = np.arange(len(longest))
        num_blocks = -(-len(self._doc_ids) // _BLOCK_SIZE)
        self._dense = np.zeros((len(longest), num_blocks * _BLOCK_SIZE))
        self._dense[
            np.arange(len(longest)).repeat(df[longest]), self._docs.of(longest)
        ] = self._gains.of(longest)
        self._block_max = self._dense.reshape(
            len(longest), num_blocks, _BLOCK_SIZE
        ).max(axis=2)
        self._list_max = self._block_max.max(axis=1)
        self.evaluated = 0

    def search(
        self, terms: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents that reach ``threshold``. Smaller ids win ties."""
        list_ids = self._long_list[terms]
        rare_terms = terms[list_ids < 0]
        list_ids = list_ids[list_ids >= 0].astype(np.int64)
        partial_scores = np.zeros(self._dense.shape[1])
        np.add.at(partial_scores, self._docs.of(rare_terms), self._gains.of(rare_terms))

        candidates = np.flatnonzero(partial_scores >= threshold / 2)
        if len(candidates) >= k:
            candidates = candidates[
                np.argpartition(-partial_scores[candidates], k - 1)[:k]
            ]
            threshold = max(
                threshold,
                (partial_scores[candidates] + self._jump(list_ids, candidates)).min(),
            )
        list_ids = list_ids[self._list_max[list_ids].argsort()]
        may_lag = self._list_max[list_ids].cumsum() < _LAGGING_SHARE * threshold
        for list_id in list_ids[~may_lag].tolist():
            partial_scores += self._dense[list_id]
        lagging_lists = list_ids[may_lag]

        pivots = np.flatnonzero(
            partial_scores >= threshold - self._list_max[lagging_lists].sum()
        )
        bounds = (
            partial_scores[pivots]
            + self._block_max[lagging_lists].sum(axis=0)[pivots // _BLOCK_SIZE]
        )
        top_ids = pivots[:0]
        scores = bounds[:0]
        batch_size = 4 * k
        while len(active := np.flatnonzero(bounds >= threshold)):
            if len(active) > batch_size:
                active = active[np.argpartition(-bounds[active], batch_size)]
            docs = pivots[active[:batch_size]]
            pivots = pivots[active[batch_size:]]
            bounds = bounds[active[batch_size:]]
            full_scores = partial_scores[docs] + self._jump(lagging_lists, docs)
            is_hit = full_scores >= threshold
            top_ids = np.append(top_ids, self._doc_ids[docs[is_hit]])
            scores = np.append(scores, full_scores[is_hit])
            top_k = np.lexsort([top_ids, -scores])[:k]
            top_ids, scores = top_ids[top_k], scores[top_k]
            threshold = scores[-1] if len(scores) == k else threshold
            batch_size *= 8
        return top_ids, scores

    def _jump(self, list_ids: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return the total score that the given long posting lists contribute to each of ``docs``."""
        self.evaluated += len(docs)
        return self._dense.take(list_ids[:, None] * self._dense.shape[1] + docs).sum(
            axis=0
        )


class _RaggedArray:
    """An array split into lists at ``offsets``, viewed as Arrow binary values so that gathers use bulk copies."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        self._bytes = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        self._kind = values.dtype

    def of(self, list_ids: np.ndarray) -> np.ndarray:
        return np.frombuffer(self._bytes.take(list_ids).buffers()[2], self._kind)
