"""Near-duplicate detection: MinHash LSH generates candidates, odd sketches filter them, exact Jaccard verifies them.

Only the connected components are needed, so the full list of pairs in a bucket is never materialised:

1. Texts with identical shingle sets are deduplicated into one node.
2. Each node is compared with one earlier node, the nearest by sketch distance in its block of any bucket. This takes
   linear time and connects almost all of a near-duplicate cluster, however large.
3. In a large bucket that still spans several components, a node is pruned if too few of its shingles occur in any
   other such node. This bound is exact, and removes the many texts that only share a passage.
4. The remaining nodes are searched exhaustively, in tiles of bounded size. Each tile filters and verifies its own
   candidates, and returns only the edges that connect two components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from doseledger.llm.batches import (
    byte_sizes,
    chunk_by_size,
    expand_ranges,
    run_starts,
    text_slices,
)
from doseledger.llm.corpus import TEXT_KEY, pack_row, text, text_key, unpack_row
from doseledger.llm.forests import find_roots
from doseledger.llm.odd_sketch import SKETCH_BITS, Sketcher, sketch_distances
from doseledger.operators.components import label_components
from doseledger.operators.joins import skew_join
from doseledger.operators.ranking import keep_first
from doseledger.session import stage

_PAIR_BATCH_SIZE = 2**16
_TEXT_BATCH_SIZE = 2048
_SHINGLES_PER_SLICE = 2**19

# Approximate shingles per tile side per unit of ``block``. Each node adds a fixed overhead to its shingle count.
_SHINGLES_PER_SIDE = 4096
_NODE_OVERHEAD = 128


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable id) and ``kept`` for each input row.

    Texts are split into words on ASCII whitespace, with A to Z lower-cased. Each text is represented by its set of
    shingles, or by a single shingle of all its words if it is too short. Texts are linked if their Jaccard similarity
    is at least ``threshold``. There are no false positives; see ``Sketcher`` for the false negative rate. ``block``
    only controls how the work is partitioned.

    Null, empty and blank texts have no shingles and are never linked. Rows with a null or duplicate id are linked
    like any other; non-null ids take precedence, and rows with the same id and text get the same result.
    """
    return _verdicts(documents, Sketcher(shingle_words, threshold), block).drop(
        *TEXT_KEY
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the one kept row of each ``near_duplicates`` component, with all its columns."""
    kept_df = _verdicts(documents, Sketcher(shingle_words, threshold), block=64).filter(
        "kept"
    )
    packed_df = documents.select(*text_key(), pack_row()).join(
        kept_df, TEXT_KEY, "left_semi"
    )
    row_num = F.row_number().over(
        Window.partitionBy(*TEXT_KEY).orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    return unpack_row(packed_df.withColumn("repeat", row_num).filter("repeat = 1"))


def _verdicts(documents: DataFrame, sketcher: Sketcher, block: int) -> DataFrame:
    texts = documents.select("doc_id", *text_key(), text().cast("binary").alias("text"))
    signatures = texts.withColumn(
        "signature", _compute_signature(sketcher, F.col("text"))
    )
    signatures = stage(
        signatures.select("doc_id", *TEXT_KEY, "signature.*"), "signatures"
    )
    nodes = keep_first(signatures.filter("size > 0"), ["digest"], TEXT_KEY)
    nodes = stage(
        nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-sets"
    )

    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    entries = stage(skew_join(entries, shared_buckets, "bucket"), "buckets")
    candidates = nodes.join(entries.select("node").distinct(), "node").join(
        texts.drop("doc_id"), TEXT_KEY
    )
    candidates = stage(
        candidates.dropDuplicates(TEXT_KEY).select("node", "size", "sketch", "text"),
        "candidates",
    )

    labels = _link_nearest_neighbours(entries, candidates, sketcher, block)
    labels = _merge_remaining_components(entries, candidates, labels, sketcher, block)

    doc_key = F.struct(*TEXT_KEY, "doc_id")
    group_id = F.coalesce("component", "node").alias("group")
    nodes = stage(
        nodes.join(labels, "node", "left").select(
            "digest", group_id, doc_key.alias("own")
        ),
        "grouped-sets",
    )
    canonical_df = skew_join(
        nodes.drop("own"),
        nodes.groupBy("group").agg(F.min("own").alias("leader")),
        "group",
    )
    canonical_key = F.coalesce("leader", doc_key)
    return skew_join(signatures, canonical_df, "digest", "left").select(
        "doc_id",
        *TEXT_KEY,
        F.col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == doc_key).alias("kept"),
    )


def _compute_signature(sketcher: Sketcher, texts: Column) -> Column:
    @F.arrow_udf("size long, digest binary, bands array<long>, sketch binary")
    def signature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in text_slices(batches):
            for start in range(0, len(chunk), _TEXT_BATCH_SIZE):
                hash_sets = [
                    sketcher.shingle_hashes(text)
                    for text in chunk[start : start + _TEXT_BATCH_SIZE].to_pylist()
                ]
                bands, sketches = sketcher.sign(hash_sets)
                fields = {
                    "size": pa.array([len(hashes) for hashes in hash_sets]),
                    "digest": pa.array(
                        [xxh3_128_digest(hashes) for hashes in hash_sets]
                    ),
                    "bands": pa.array(list(bands)),
                    "sketch": pa.array([sketch.tobytes() for sketch in sketches]),
                }
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return signature_udf.asNondeterministic()(texts)


def _link_nearest_neighbours(
    entries: DataFrame, candidates: DataFrame, sketcher: Sketcher, block: int
) -> DataFrame:
    """Assign each candidate a ``component`` by comparing it with its nearest earlier node. The edges form a forest."""

    @F.arrow_udf("boolean")
    def is_similar(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        return pa.array(
            [sketcher.linked(a.as_py(), b.as_py()) for a, b in zip(texts, other_texts)],
            pa.bool_(),
        )

    block_id = F.pmod(F.xxhash64("bucket", "node"), F.ceil(F.col("members") / block))
    blocks = entries.join(candidates, "node").groupBy("bucket", block_id)
    blocks = blocks.agg(
        F.sort_array(F.collect_list(F.struct("node", "size", "sketch"))).alias("nodes")
    ).select("nodes")
    neighbours = blocks.mapInArrow(
        partial(_find_nearest_predecessors, sketcher=sketcher),
        "node long, other long, distance int",
    )
    texts = candidates.select("node", "text")
    pairs = keep_first(neighbours, ["node"], ["distance", "other"]).join(texts, "node")
    pairs = skew_join(pairs, texts.toDF("other", "other_text"), "other")
    edges = stage(
        pairs.filter(is_similar.asNondeterministic()("text", "other_text")).select(
            "node", "other"
        ),
        "links",
    )
    node_roots = candidates.select("node").join(find_roots(edges), "node", "left")
    return node_roots.select("node", F.coalesce("root", "node").alias("component"))


def _find_nearest_predecessors(
    batches: Iterator[pa.RecordBatch], sketcher: Sketcher
) -> Iterator[pa.RecordBatch]:
    """For each node in a block, yield the nearest earlier node that passes the size and sketch distance filters."""
    for batch in batches:
        members = batch["nodes"].flatten()
        block_sizes = batch["nodes"].value_lengths().to_numpy()
        node = members.field("node").to_numpy()
        size = members.field("size").to_numpy()
        sketch = _extract_sketches(members)
        block_start = np.repeat(np.cumsum(block_sizes) - block_sizes, block_sizes)
        n_earlier = np.arange(len(node)) - block_start
        for chunk in chunk_by_size(n_earlier, _PAIR_BATCH_SIZE):
            a = np.arange(chunk.start, chunk.stop).repeat(n_earlier[chunk])
            b = expand_ranges(block_start[chunk], n_earlier[chunk])
            distance = sketch_distances(sketch[a], sketch[b])
            sizes_compatible = sketcher.suffices(
                np.minimum(size[a], size[b]), size[a], size[b]
            )
            eligible = np.flatnonzero(
                sizes_compatible & (distance <= sketcher.max_distance)
            )
            eligible = eligible[np.lexsort([distance[eligible], a[eligible]])]
            nearest = eligible[run_starts(a[eligible])]
            yield pa.record_batch(
                {
                    "node": node[a[nearest]],
                    "other": node[b[nearest]],
                    "distance": distance[nearest],
                }
            )


def _extract_sketches(members: pa.StructArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(members.field("sketch").to_pylist()), np.uint64
    ).reshape(-1, SKETCH_BITS // 64)


def _merge_remaining_components(
    entries: DataFrame,
    candidates: DataFrame,
    labels: DataFrame,
    sketcher: Sketcher,
    block: int,
) -> DataFrame:
    """Return the final component labels, merged so that no similar pair within a bucket spans two components.

    Buckets with the same minimum node overlap heavily, so they are searched as one cell. Each text is then shuffled
    once per cell rather than once per bucket.
    """
    members = entries.join(labels, "node")
    spans_components = (F.min("component") < F.max("component")).alias("mixed")
    buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("cell"), spans_components)
        .filter("mixed")
    )
    members = skew_join(members, buckets, "bucket").groupBy("cell", "node", "component")
    is_large = F.col("members") > block
    members = stage(
        members.agg(
            F.bool_or(is_large).alias("in_crowd"), F.bool_and(is_large).alias("only")
        ),
        "cells",
    )
    if members.isEmpty():
        return labels
    large_bucket_nodes = stage(
        candidates.join(members.filter("in_crowd"), "node", "left_semi"), "crowd"
    )
    unlinkable = _find_unlinkable_nodes(large_bucket_nodes, sketcher).withColumn(
        "only", F.lit(True)
    )
    members = stage(
        members.join(unlinkable, ["node", "only"], "left_anti").join(
            candidates, "node"
        ),
        "open-cells",
    )

    tiles = _tiles(members, block * _SHINGLES_PER_SIDE)
    edges = stage(
        tiles.mapInArrow(
            partial(_link_tiles, sketcher=sketcher), "one long, other long"
        ),
        "links",
    )
    if edges.isEmpty():
        return labels
    merged = label_components(labels, edges, "component", "merged")
    return merged.select("node", F.col("merged").alias("component"))


def _find_unlinkable_nodes(crowd: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return the nodes that have too many unique shingles to reach the threshold with any other node in ``crowd``."""
    n_slices = (crowd.agg(F.sum("size")).first()[0] or 0) // _SHINGLES_PER_SLICE + 1

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_by_size(byte_sizes(batch["text"]), 2**23)
        ):
            hash_sets = [
                sketcher.shingle_hashes(text).view(np.int64)
                for text in nodes["text"].to_pylist()
            ]
            shingles, owners = _find_unique_shingle_owners(
                np.concatenate(hash_sets),
                nodes["node"].to_numpy().repeat([*map(len, hash_sets)]),
            )
            slice_ids = (shingles >> 32) * n_slices >> 32
            starts = run_starts(slice_ids)
            lists = [
                pa.ListArray.from_arrays(np.append(starts, len(owners)), values)
                for values in (shingles, owners)
            ]
            yield pa.record_batch(
                [slice_ids[starts], *lists], ["slice", "shingles", "owners"]
            )

    def count_unique_shingles(table: pa.Table) -> pa.Table:
        _, owners = _find_unique_shingle_owners(
            *[
                pc.list_flatten(table[name]).to_numpy()
                for name in ("shingles", "owners")
            ]
        )
        return pa.table(
            list(np.unique(owners[owners >= 0], return_counts=True)), ["node", "own"]
        )

    slices = crowd.select("node", "text").mapInArrow(
        partition_shingles, "slice long, shingles array<long>, owners array<long>"
    )
    unique_counts = slices.groupBy("slice").applyInArrow(
        count_unique_shingles, "node long, own long"
    )
    unique_counts = unique_counts.groupBy("node").agg(F.sum("own").alias("own"))
    n_shared = F.col("size") - F.col("own")
    return (
        unique_counts.join(crowd, "node")
        .filter(~sketcher.suffices(n_shared, F.col("size"), n_shared))
        .select("node")
    )


def _find_unique_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and the owner of each, or -1 for shingles that occur more than once."""
    distinct, first_index, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(counts == 1, owners[first_index], -1)


def _tiles(members: DataFrame, side: int) -> DataFrame:
    """Tile each cell by pairing every block of query nodes (``asks``) with every block of all its nodes (``answers``).

    A query node is only compared with nodes of lower ``rank``, so the cell's largest component needs no queries.
    """
    components = members.groupBy("cell", "component").agg(
        F.sum(F.col("size") + _NODE_OVERHEAD).alias("weight")
    )
    cells = components.groupBy("cell").agg(
        F.ceil((F.sum("weight") - F.max("weight")) / side).alias("rows"),
        F.ceil(F.sum("weight") / side).alias("columns"),
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
    )
    rank = F.when(F.col("component") == F.col("largest"), -1).otherwise(
        F.col("component")
    )
    row, column = (
        F.pmod(F.xxhash64("node"), count_col) for count_col in ("rows", "columns")
    )
    query_tiles = F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1), lambda index: F.array(row, index)
    )
    target_tiles = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1), lambda index: F.array(index, column)
    )
    tile_ids = F.when(rank >= 0, F.array_union(query_tiles, target_tiles)).otherwise(
        target_tiles
    )
    role_flags = [
        (F.col("tile")[0] == row).alias("asks"),
        (F.col("tile")[1] == column).alias("answers"),
    ]
    member = F.struct(
        "component", "size", "sketch", "text", rank.alias("rank"), *role_flags
    )
    exploded = skew_join(members, cells.filter("rows > 0"), "cell").withColumn(
        "tile", F.explode(tile_ids)
    )
    return (
        exploded.groupBy("cell", "tile")
        .agg(F.collect_list(member).alias("nodes"))
        .select("nodes")
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], sketcher: Sketcher
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            edge
            for tile in batch["nodes"]
            for edge in _link_tile(tile.values, sketcher)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )


def _link_tile(nodes: pa.StructArray, sketcher: Sketcher) -> Iterator[tuple[int, int]]:
    """Yield enough verified edges between components to give the same connectivity as all similar pairs in the tile."""
    field_names = ("component", "size", "rank", "asks", "answers")
    component, size, rank, is_query, is_target = (
        np.array(nodes.field(name)) for name in field_names
    )
    sketch = _extract_sketches(nodes)
    texts = nodes.field("text").to_pylist()
    hashes = np.concatenate([sketcher.shingle_hashes(text) for text in texts])
    _, shingle_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = counts[shingle_ids] > 1
    n_shared = np.add.reduceat(is_shared, np.cumsum(size) - size, dtype=np.int64)
    shingle_ids = shingle_ids[is_shared]
    starts = np.cumsum(n_shared) - n_shared
    last_seen_in = np.full(len(counts), -1)

    for query in np.flatnonzero(
        is_query & (rank >= 0) & sketcher.suffices(n_shared, size, n_shared)
    ):
        eligible = is_target & (rank < rank[query]) & (component != component[query])
        targets = np.flatnonzero(
            eligible
            & sketcher.suffices(
                np.minimum(n_shared, n_shared[query]), size, size[query]
            )
        )
        targets = targets[
            sketch_distances(sketch[targets], sketch[query]) <= sketcher.max_distance
        ]
        last_seen_in[shingle_ids[starts[query] : starts[query] + n_shared[query]]] = (
            query
        )
        in_query = (
            last_seen_in[shingle_ids[expand_ranges(starts[targets], n_shared[targets])]]
            == query
        )
        overlap = np.add.reduceat(
            in_query, np.cumsum(n_shared[targets]) - n_shared[targets], dtype=np.int64
        )
        for target in targets[sketcher.suffices(overlap, size[targets], size[query])]:
            if component[target] != component[query] and sketcher.linked(
                texts[query], texts[target]
            ):
                yield component[query], component[target]
                component[component == component[query]] = component[target]
