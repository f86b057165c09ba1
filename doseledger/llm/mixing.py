"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

1. Each source gets a target word count in proportion to its weight, capped at a small multiple of its own size.
2. A source's documents are concatenated in a seeded order, for as many epochs as needed to reach the target. This
   stream is split into blocks, giving the source an exact block quota.
3. A binary tree over the output shards splits the quotas: each node samples its left half's blocks without
   replacement. Shard sizes differ by at most one block, and their composition matches a uniform global shuffle.
4. A shard's quota for a source is a range of draw indexes, which a permutation maps to blocks. The ranges are
   disjoint, so every block is drawn exactly once.
5. Documents are shuffled within each shard.

Planning uses only ids and sizes. Texts are joined back once the plan is complete.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doseledger.llm.corpus import (
    pack_row,
    row_hash,
    get_shuffle_partitions,
    text,
    unpack_row,
)
from doseledger.llm.feistel import permute
from doseledger.llm.ranges import number_rows
from doseledger.operators.joins import null_safe_join
from doseledger.session import stage

WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SOURCE_GROUPS = 256
# NumPy needs a population below 10^9. Blocks are enlarged to reserve half of that for the sources' partial last blocks.
_MAX_FULL_BLOCKS = 500_000_000


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Weight sources by name. ``None`` matches the null source, and unlisted sources get ``default_weight``."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            pairs, "source string, weight double"
        )
        return null_safe_join(sources, weight_lookup, ["source"], "left").fillna(
            float(default_weight), ["weight"]
        )

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` to sources round-robin, in code point order with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = number_rows(sources, F.coalesce(F.hex("source"), F.lit("~")))
        weight_index = (F.col("number") % len(weights)).cast("int")
        return unpack_row(
            numbered,
            weight=F.get(F.lit([float(weight) for weight in weights]), weight_index),
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. ``takes`` has one row per sampled copy of a document, with its ``shard``."""

    corpus: DataFrame
    sizes: DataFrame
    targets: DataFrame
    takes: DataFrame
    shards: int

    def documents(self, with_shard: bool = False) -> DataFrame:
        """Return the sampled rows, partitioned by shard and shuffled within each, optionally with their ``shard``."""
        join_keys = ["doc_id", "version"]
        fill_id = {"doc_id": F.coalesce(*join_keys)}
        packed = self.corpus.select(
            "doc_id", row_hash(self.corpus).alias("version"), pack_row()
        )
        samples = self.takes.withColumns(fill_id).join(
            packed.withColumns(fill_id).dropDuplicates(join_keys), join_keys
        )
        shuffled = samples.repartitionById(self.shards, "shard").sortWithinPartitions(
            "shard", "lot", *join_keys
        )
        return unpack_row(shuffled, **({"shard": F.col("shard")} if with_shard else {}))

    def usage(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``shards``.
        """
        shard_lists = self.takes.groupBy("entry").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        df = null_safe_join(
            self.sizes.join(shard_lists, "entry", "left"), self.targets, ["source"]
        )
        shards = F.coalesce("shards", F.array().cast("array<int>"))
        sampled_words = F.size(shards) * F.col("size")
        return df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
            shards.alias("shards"),
        )


def mix_sources(
    documents: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 2048,
    shard_words: int = 2_000_000,
    min_shards: int = 8,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` of the total word count, allocated across ``source`` values by ``weight_fn``.

    Each target is capped at ``max_repeats`` times its source's size, and the excess is redistributed by weight.
    Documents are sampled whole and at most ``max_repeats`` times, so a source deviates from its target by at most
    half of its longest document. The same rows and arguments produce the same mix on any cluster.

    A null source is treated like any other. Documents without words have size 0 and are never sampled. Rows with a
    null or duplicate id, and fully duplicated rows, each count as a separate document.
    """
    sizes = documents.select(
        "doc_id",
        row_hash(documents).alias("version"),
        F.monotonically_increasing_id().alias("entry"),
        F.col("source").cast("string").alias("source"),
        F.regexp_count(text(), F.lit(_WORD_PATTERN)).cast("long").alias("size"),
    )
    sizes = stage(sizes, "document-sizes")
    sources = stage(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes"
    )
    word_budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _allocate_targets(
        stage(weight_fn(sources), "source-weights"), word_budget, max_repeats
    )

    block_words = max(block_words, math.ceil(word_budget / _MAX_FULL_BLOCKS))
    num_shards = max(min_shards, math.ceil(word_budget / shard_words))
    quotas = targets.select(
        "source", F.ceil(F.col("target") / block_words).alias("quota")
    ).filter("quota > 0")
    stream = _source_streams(sizes, targets, seed).withColumn(
        "block", F.floor(F.col("position") / block_words)
    )
    samples = null_safe_join(
        stream, _assign_blocks_to_shards(quotas, num_shards, seed), ["source", "block"]
    )
    sort_key = F.xxhash64(F.lit(seed), "source", "position").alias("lot")
    samples = stage(
        samples.select(
            "entry", "doc_id", "version", "source", "block", "shard", sort_key
        ),
        "mix",
    )
    return MixPlan(documents, sizes, targets, samples, num_shards)


def _allocate_targets(
    sources: DataFrame, word_budget: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    weight = F.greatest("weight", F.lit(0.0))
    cap = (F.col("source_size") * max_repeats).cast("double")
    rate = 0.0
    while True:
        capped = weight * rate >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(capped, cap)), F.sum(F.when(~capped, weight))
        ).first()
        next_rate = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.select(
                "source", "source_size", F.least(weight * rate, cap).alias("target")
            )
        rate = next_rate


def _source_streams(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Return one row per document and epoch whose midpoint ``position`` in the stream is below the source's target.

    The running total is computed in two levels, over buckets of the sort key, so that no task holds a whole source.
    """
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "version")
    bucket_bits = (8 * get_shuffle_partitions(sizes)).bit_length()
    df = sizes.filter("size > 0").withColumns(
        {"order": sort_key, "slice": F.shiftright(sort_key, 64 - bucket_bits)}
    )
    source_window = Window.partitionBy("source").orderBy("slice")
    buckets = df.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    buckets = buckets.withColumn(
        "before", F.sum("words").over(source_window) - F.col("words")
    )
    df = null_safe_join(
        df, null_safe_join(buckets, targets, ["source"]), ["source", "slice"]
    )

    bucket_window = Window.partitionBy("source", "slice").orderBy(
        "order", "doc_id", "version", "entry"
    )
    df = df.withColumn(
        "middle",
        F.col("before") + F.sum("size").over(bucket_window) - F.col("size") / 2,
    )
    epochs = F.sequence(
        F.lit(0).cast("long"), F.floor(F.col("target") / F.col("source_size"))
    )
    df = df.withColumn(
        "position",
        F.explode(
            F.transform(epochs, lambda epoch: epoch * df.source_size + df.middle)
        ),
    )
    return df.filter("position < target").select(
        "entry", "doc_id", "version", "source", "position"
    )


def _assign_blocks_to_shards(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to each (``source``, ``block``) pair.

    Sources are hashed into a fixed number of groups, so that neither the driver nor a task has to hold all of them.
    """
    grouped = quotas.withColumn(
        "group", F.pmod(F.xxhash64("source"), F.lit(_SOURCE_GROUPS))
    )
    totals = dict(sorted(grouped.groupBy("group").sum("quota").collect()))

    def allocate_draws(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sources = (
            pa.concat_batches(list(batches))
            .sort_by("source")
            .select(["source", "quota"])
        )
        group = list(totals).index(key[0].as_py())
        tree = split_quotas(
            np.array(list(totals.values())),
            group,
            sources["quota"].to_numpy(),
            range(shards),
            seed,
        )
        offsets = np.zeros(len(sources), dtype=np.int64)
        for leaves in batched(tree, max(1, 4096 // len(sources))):
            counts = np.array([counts for _, counts in leaves])
            ends = offsets + counts.cumsum(axis=0)
            offsets = ends[-1]
            leaf, source = counts.nonzero()
            shard = np.array([shard for shard, _ in leaves], dtype=np.int32)[leaf]
            draws = {
                "shard": shard,
                "first": (ends - counts)[leaf, source],
                "last": ends[leaf, source] - 1,
            }
            yield pa.record_batch(
                {name: sources[name].take(source) for name in sources.column_names}
                | draws
            )

    schema = "source string, quota long, shard int, first long, last long"
    draw_ranges = grouped.groupBy("group").applyInArrow(allocate_draws, schema)
    draws = draw_ranges.repartition("source", "shard").withColumn(
        "draw", F.explode(F.sequence("first", "last"))
    )
    block = permute(F.col("draw"), F.col("quota"), F.xxhash64(F.lit(seed), "source"))
    return draws.select("source", block.alias("block"), "shard")


def split_quotas(
    totals: np.ndarray, group: int, quotas: np.ndarray, shards: range, seed: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard's share of the ``quotas`` of one group's sources, skipping shards that receive no blocks.

    Each node first splits the ``totals`` of all groups with a draw seeded independently of the group, so that all
    tasks get the same split without coordination. It then splits this group's share among its sources.
    """
    if not totals[group]:
        return
    if len(shards) == 1:
        yield shards[0], quotas
        return
    mid = len(shards) // 2
    node_seed = [seed % 2**64, shards.start, shards.stop]
    left_blocks = int(totals.sum()) * mid // len(shards)
    left_totals = np.random.default_rng(node_seed).multivariate_hypergeometric(
        totals, left_blocks
    )
    left_quotas = np.random.default_rng(
        [*node_seed, group + 1]
    ).multivariate_hypergeometric(quotas, left_totals[group])
    yield from split_quotas(left_totals, group, left_quotas, shards[:mid], seed)
    yield from split_quotas(
        totals - left_totals, group, quotas - left_quotas, shards[mid:], seed
    )
