"""Exact BM25 top-k search over a sharded inverted index.

Shards are built within each input partition, without a shuffle. Document frequencies and the mean document length
are aggregated over all shards, so scores are exactly comparable across shards. Each task searches one shard for one
block of queries, both of bounded size. Shards are searched in waves of increasing size. Each query's current k-th
best score is the initial threshold for the next wave, so later shards prune more and return fewer hits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.llm.batches import byte_sizes, chunk_by_size
from doseledger.llm.block_max import SHARD_SCHEMA, ShardSearcher, build_shard
from doseledger.llm.corpus import valid_utf8_text
from doseledger.llm.words import count_words
from doseledger.operators.joins import skew_join
from doseledger.operators.ranking import top_n_per_key
from doseledger.session import stage

_HITS_SCHEMA = "query_id long, doc_id long, points double"
_SCORE_SCALE = 2.0**30
_MAX_DOCUMENTS_PER_SHARD = 2**15
_SLICES_PER_SHARD = 16
_WAVE_GROWTH = 8
_FIRST_WAVE_SHARDS = 4


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index made of materialised ``shards``, one per row, and corpus-wide totals."""

    shards: DataFrame
    shard_count: int
    documents: int
    words: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = 1_000_000,
    ) -> DataFrame:
        """Return the top ``k`` documents for each of ``queries`` (``query_id``, ``text``), with ``rank`` and ``score``.

        A query is treated as a set of terms. Only documents containing at least one of them match, so a query with no
        terms returns no rows. The IDF is ln(1 + (N - df + 0.5) / (df + 0.5)), and each term's score contribution is
        rounded to 2^-30. Ties are broken by ascending ``doc_id``. Queries with a null id are dropped, and queries
        with the same id are merged.
        """
        weighted_queries = stage(self._weigh(queries), "weighted-queries")
        num_blocks = (
            weighted_queries.agg(F.sum(F.size("weights"))).first()[0] or 0
        ) // block_terms + 1
        search_fn = partial(
            _search_shards,
            k=k,
            mean_length=max(self.words, 1) / max(self.documents, 1),
            k1=k1,
            b=b,
        )
        top_hits = queries.sparkSession.createDataFrame(
            [], f"{_HITS_SCHEMA}, place int"
        )
        for wave in self._waves():
            thresholds = top_hits.filter(F.col("place") == k).drop("place")
            wave_queries = weighted_queries.join(thresholds, "query_id", "left").fillna(
                {"points": 0.5, "doc_id": 0}
            )
            query_blocks = wave_queries.groupBy(
                F.pmod(F.xxhash64("query_id"), F.lit(num_blocks))
            )
            query_blocks = query_blocks.agg(
                F.collect_list(F.struct("*")).alias("queries")
            ).select("queries")
            hits = wave.crossJoin(stage(query_blocks, "query-blocks")).mapInArrow(
                search_fn, _HITS_SCHEMA
            )
            merged = top_n_per_key(
                hits.unionByName(top_hits.drop("place")),
                ["query_id"],
                [F.desc("points"), "doc_id"],
                k,
            )
            top_hits = stage(merged, "best-hits")
        score = F.col("points") / _SCORE_SCALE
        return top_hits.select(
            "query_id", F.col("place").alias("rank"), "doc_id", score.alias("score")
        )

    def _weigh(self, queries: DataFrame) -> DataFrame:
        """Return each query's in-vocabulary ``terms``, space-separated, with their scaled IDF ``weights``."""
        texts = queries.select(
            F.col("query_id").cast("long"), valid_utf8_text().alias("text")
        ).dropna()
        query_terms = texts.mapInArrow(_tokenize_queries, "query_id long, term string")
        shard_doc_freqs = self.shards.select(
            F.inline(F.arrays_zip(F.split("terms", " "), "df"))
        ).toDF("term", "df")
        doc_freq = F.sum("df")
        idf = F.log1p((self.documents - doc_freq + 0.5) / (doc_freq + 0.5))
        weights = shard_doc_freqs.groupBy("term").agg(
            (idf * _SCORE_SCALE).alias("weight")
        )
        known_terms = F.collect_set(F.struct("term", "weight")).alias("known")
        weighted = (
            skew_join(query_terms, weights, "term").groupBy("query_id").agg(known_terms)
        )
        return weighted.selectExpr(
            "query_id",
            "array_join(known.term, ' ') AS terms",
            "known.weight AS weights",
        )

    def _waves(self) -> list[DataFrame]:
        """Split shards into waves by the pseudo-random ``lot`` column, so the total searched grows geometrically."""
        fractions = [1.0]
        while self.shard_count * fractions[0] / _WAVE_GROWTH >= _FIRST_WAVE_SHARDS:
            fractions.insert(0, fractions[0] / _WAVE_GROWTH)
        sort_key = F.col("lot")
        cutoffs = self.shards.approxQuantile("lot", fractions, fractions[0] / 100)
        return [
            self.shards.filter((sort_key > low) & (sort_key <= high))
            for low, high in pairwise([-1.0, *cutoffs])
        ]


def build_index(documents: DataFrame, shard_bytes: int = 24_000_000) -> SearchIndex:
    """Build a full-text index with about ``shard_bytes`` of text per shard. Shard size does not affect results.

    Terms are lowercased runs of letters, marks and digits. Null and empty texts count as documents of length 0.
    Duplicate rows are indexed as separate documents. Rows with a null id are dropped, as results could not identify them.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
    ).dropna()
    shards = texts.mapInArrow(
        partial(_build_shards, shard_bytes=shard_bytes), SHARD_SCHEMA
    )
    shards = stage(
        shards.withColumn("lot", F.pmod(F.xxhash64("doc_ids"), F.lit(2**32)) / 2**32),
        "index",
    )
    word_count = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    totals = shards.agg(
        F.count("*"), F.sum(F.size("lengths")), F.sum(word_count)
    ).first()
    return SearchIndex(shards, *[total or 0 for total in totals])


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, word_counts, buffered_bytes = [], [], 0
    for batch in batches:
        # Applying a minimum size per text also caps the number of documents in a shard.
        sizes = np.maximum(
            byte_sizes(batch["text"]), shard_bytes // _MAX_DOCUMENTS_PER_SHARD + 1
        )
        for chunk in chunk_by_size(sizes, shard_bytes // _SLICES_PER_SHARD):
            doc_ids.append(batch["doc_id"][chunk].to_numpy().copy())
            word_counts.append(count_words(batch["text"][chunk]))
            buffered_bytes += sizes[chunk].sum()
            if buffered_bytes >= shard_bytes:
                yield build_shard(np.concatenate(doc_ids), word_counts)
                doc_ids, word_counts, buffered_bytes = [], [], 0
    if word_counts:
        yield build_shard(np.concatenate(doc_ids), word_counts)


def _tokenize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(byte_sizes(batch["text"]), 2**21):
            words = count_words(batch["text"][chunk])
            query_ids = batch["query_id"][chunk].take(words.row)
            yield pa.record_batch(
                {"query_id": query_ids, "term": words.terms.take(words.term)}
            )


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, mean_length: float, k1: float, b: float
) -> Iterator[pa.RecordBatch]:
    """For each (shard, query block) row, yield the hits that outrank a query's current k-th best hit."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        queries = row["queries"].flatten()
        vocabulary = pc.split_pattern(row["terms"], " ").flatten()
        term_ids = pc.index_in(
            pc.split_pattern(queries.field("terms"), " ").flatten(), vocabulary
        )
        valid_idx = np.flatnonzero(term_ids.is_valid())
        term_ids = term_ids.drop_null().to_numpy().astype(np.int64)
        idf = np.zeros(len(vocabulary))
        idf[term_ids] = queries.field("weights").flatten().to_numpy()[valid_idx]
        searcher = ShardSearcher(row, idf, mean_length, k1, b)

        query_terms = np.split(
            term_ids,
            np.searchsorted(
                valid_idx, np.cumsum(queries.field("weights").value_lengths())
            ),
        )
        thresholds, kth_doc_ids = (
            queries.field("points").to_numpy(),
            queries.field("doc_id").to_numpy(),
        )
        hits = [
            searcher.search(terms, k, threshold)
            for terms, threshold in zip(query_terms, thresholds)
        ]
        query_idx = np.arange(len(hits)).repeat([len(ids) for ids, _ in hits])
        ids, scores = (np.concatenate(column) for column in zip(*hits))
        result = pa.record_batch(
            {
                "query_id": queries.field("query_id").take(query_idx),
                "doc_id": ids,
                "points": scores,
            }
        )
        yield result.filter(
            (scores > thresholds[query_idx]) | (ids < kth_doc_ids[query_idx])
        )
