"""Exact substring deduplication across a corpus, using one suffix array per shard.

A suffix array only detects duplicates within its own shard, so text is partitioned such that equal windows of
``min_length`` bytes are always co-located:

- Each window selects an anchor, a shorter substring chosen by content alone (a minimizer). Equal windows select
  equal anchors, so the text around an anchor that occurs only once is not sent to any shard.
- All text around an anchor is routed by the location of one of its occurrences. Adjacent anchors are usually routed
  by the same document, so a shared passage is shuffled as a single record.
- For a hot anchor, one too frequent for a single shard, the surrounding segments are deduplicated and then
  repartitioned by longer anchors. The final anchor is the whole window, which removes any remaining skew.

Hashes are used only for partitioning. Window equality is always determined by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.llm.batches import (
    byte_sizes,
    chunk_by_size,
    expand_ranges,
    run_starts,
    splitmix64_mix,
)
from doseledger.llm.corpus import (
    TEXT_KEY,
    int_div,
    let,
    pack_row,
    text,
    text_key,
    unpack_row,
)
from doseledger.llm.spans import covered, gaps_between, merged_spans, sorted_bounds
from doseledger.llm.suffix_arrays import byte_words, permuted_lcp_array, suffix_array
from doseledger.operators.joins import skew_join
from doseledger.session import stage

_POSITION_KEY = [*TEXT_KEY, "offset"]
_WINDOWS_PER_PIECE = 2**16
_POSITION_BITS = 24
_ANCHOR_RANGES_PER_SHARD = 16


def remove_repeated_strings(
    documents: DataFrame,
    min_length: int = 200,
    shard_bytes: int = 2**20,
    crowd: int = 256,
) -> DataFrame:
    """Remove all bytes covered by a ``min_length``-byte substring that also occurs elsewhere, keeping every row.

    Substrings are compared on the input's UTF-8 bytes. They may overlap or be in the same text, but never span texts.
    All occurrences are removed, so a fully duplicated text becomes empty. Ids do not affect the result and may be null
    or duplicated. ``shard_bytes`` and ``crowd``, the maximum segments per anchor in a shard, only affect partitioning.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (merged half-open spans) and ``kept_bytes``. ``text`` is replaced
    by the kept bytes, with U+FFFD where a removal splits a character. A null text stays null and has zero bytes.
    """
    bounds = _find_repeated_spans(documents, min_length, shard_bytes, crowd).distinct()
    bounds = stage(bounds.groupBy(*TEXT_KEY).agg(*sorted_bounds()), "repeats")
    with_spans = documents.select(*text_key(), pack_row()).join(
        bounds, TEXT_KEY, "left"
    )
    with_spans = with_spans.select(
        "row", "row.text", merged_spans(F.col("starts"), F.col("ends")).alias("spans")
    )
    spans = F.col("spans")
    return unpack_row(
        with_spans.withColumn(
            "kept",
            let(text().cast("binary"), lambda data: _remove_byte_spans(data, spans)),
        ),
        text=F.when(F.col("text").isNotNull(), F.make_valid_utf8("kept")),
        n_bytes=F.octet_length(text()).cast("long"),
        n_removed=covered(spans),
        removed_spans=spans,
        kept_bytes=F.col("kept").cast("binary"),
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    slices = F.transform(
        gaps_between(spans, F.length(data)),
        lambda gap: data.substr(gap["start"] + 1, gap["length"]),
    )
    return F.array_join(slices.cast("array<string>"), "")


def _find_repeated_spans(
    documents: DataFrame, min_length: int, shard_bytes: int, crowd: int
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the duplicate windows of each text."""
    if not 8 <= min_length <= 2 ** (_POSITION_BITS - 1):
        raise ValueError("min_length must be between 8 bytes and 8 MiB")
    chunks = _split_into_chunks(documents, min_length)
    routed_passages = []
    duplicate_spans = []
    for anchor_length in sorted(
        {max(8, min_length // 3), max(8, 7 * min_length // 8), min_length}
    ):
        passages = stage(
            _route_passages(chunks, min_length, anchor_length, crowd), "passages"
        )
        routed_passages.append(passages.filter("home IS NOT NULL"))
        skewed = passages.filter("home IS NULL")
        if skewed.isEmpty():
            break
        deduped = skewed.groupBy("bytes").agg(
            F.count("*").alias("copies"), F.min(F.struct(*_POSITION_KEY)).alias("first")
        )
        deduped = stage(deduped, "crowded-segments")
        duplicates = skew_join(
            skewed, deduped.filter("copies > 1"), "bytes", "left_semi"
        )
        duplicate_spans.append(
            duplicates.selectExpr(*TEXT_KEY, "offset AS start", "offset + size AS end")
        )
        chunks = deduped.select("first.*", "bytes")

    passages = reduce(DataFrame.unionByName, routed_passages)
    num_shards = (passages.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    shard_spans = (
        passages.withColumn("shard", F.pmod("home", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_repeats(shard, min_length),
            "doc long, version int, start int, end int",
        )
    )
    return reduce(DataFrame.unionByName, duplicate_spans, shard_spans)


def _split_into_chunks(documents: DataFrame, min_length: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, such that each window is in exactly one chunk."""
    texts = documents.select(*text_key(), text().cast("binary").alias("data")).filter(
        F.length("data") >= min_length
    )
    offsets = F.sequence(
        F.lit(0), F.length("data") - min_length, F.lit(_WINDOWS_PER_PIECE)
    )

    def build_chunk(offset: Column) -> Column:
        data = F.col("data").substr(
            offset + 1, F.lit(_WINDOWS_PER_PIECE + min_length - 1)
        )
        return F.struct(offset.alias("offset"), data.alias("bytes"))

    return texts.select(*TEXT_KEY, F.inline(F.transform(offsets, build_chunk)))


def _route_passages(
    chunks: DataFrame, min_length: int, anchor_length: int, crowd: int
) -> DataFrame:
    """Return the passages around repeated anchors with their shard key ``home``, which is null for hot anchors."""
    scan_fn = partial(_scan_anchors, min_length=min_length, anchor_length=anchor_length)
    schema = "doc long, version int, offset int, start int, windows int, anchor long, places int"
    segments = stage(chunks.mapInArrow(scan_fn, schema), "anchors")
    bucket = int_div(
        F.col("offset") + F.col("start"),
        _ANCHOR_RANGES_PER_SHARD * (min_length - anchor_length + 1),
    )
    shard_key = F.when(F.count("*") <= crowd, F.min(F.hash("doc", bucket))).alias(
        "home"
    )
    repeated = (
        segments.groupBy("anchor")
        .agg(F.sum("places").alias("places"), shard_key)
        .filter("places > 1")
        .drop("places")
    )
    end = F.col("start") + F.col("windows") + min_length - 1
    sorted_segments = F.sort_array(
        F.collect_set(F.struct("start", end.alias("end"), "home"))
    ).alias("wanted")
    chunk_segments = (
        skew_join(segments, repeated, "anchor")
        .groupBy(*_POSITION_KEY)
        .agg(sorted_segments)
    )
    return chunks.join(chunk_segments, _POSITION_KEY).select(
        *TEXT_KEY, F.inline(_extract_passages(F.col("wanted")))
    )


def _extract_passages(segments: Column) -> Column:
    """Merge a chunk's consecutive segments that overlap and share a shard key, and extract their bytes."""

    def is_boundary(left: Column, right: Column) -> Column:
        return F.coalesce(
            (left["home"] != right["home"]) | (right["start"] > left["end"]),
            F.lit(True),
        )

    def build_passage(first: Column, last: Column) -> Column:
        size = last["end"] - first["start"]
        return F.struct(
            (F.col("offset") + first["start"]).alias("offset"),
            size.alias("size"),
            first["home"].alias("home"),
            F.col("bytes").substr(first["start"] + 1, size).alias("bytes"),
        )

    first_segments = F.filter(
        segments, lambda segment, i: is_boundary(F.get(segments, i - 1), segment)
    )
    last_segments = F.filter(
        segments, lambda segment, i: is_boundary(segment, F.get(segments, i + 1))
    )
    return F.zip_with(first_segments, last_segments, build_passage)


def _scan_anchors(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = chunk_by_size(byte_sizes(batch["bytes"]), 2 * _WINDOWS_PER_PIECE)
        yield pa.concat_batches(
            [
                _find_anchor_segments(batch[part], min_length, anchor_length)
                for part in parts
            ]
        )


def _find_anchor_segments(
    chunks: pa.RecordBatch, min_length: int, anchor_length: int
) -> pa.RecordBatch:
    """Return runs of consecutive windows that share an anchor, with the anchor's occurrence count as ``places``."""
    sizes = byte_sizes(chunks["bytes"])
    ends = np.cumsum(sizes)
    words = byte_words(np.frombuffer(b"".join(chunks["bytes"].to_pylist()), np.uint8))
    num_candidates = min_length - anchor_length + 1
    minimizers = _window_minimizers(words, num_candidates)
    minimizers[
        expand_ranges(ends - min_length + 1, np.full(len(ends), min_length - 1))
    ] = -1
    minimizers[-1] = -1
    bounds = run_starts(minimizers)
    valid_runs = np.flatnonzero(minimizers[bounds] >= 0)
    starts = bounds[valid_runs]
    stops = bounds[valid_runs + 1]

    anchor_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, anchor_length, 8):
        anchor_hashes = splitmix64_mix(
            anchor_hashes ^ words[minimizers[starts] + min(offset, anchor_length - 8)]
        )
    chunk_idx = np.searchsorted(ends, starts, side="right")
    local_starts = starts - (ends - sizes)[chunk_idx]
    # In periodic text the same anchor recurs every period. Merging those runs keeps the output as sparse as elsewhere.
    group_starts = run_starts(chunk_idx, anchor_hashes, local_starts // num_candidates)
    segments = {
        "start": local_starts[group_starts].astype(np.int32),
        "windows": np.add.reduceat(stops - starts, group_starts).astype(np.int32),
        "anchor": anchor_hashes[group_starts].view(np.int64),
        "places": np.diff(group_starts, append=len(starts)).astype(np.int32),
    }
    return pa.record_batch(
        {name: chunks[name].take(chunk_idx[group_starts]) for name in _POSITION_KEY}
        | segments
    )


def _window_minimizers(words: np.ndarray, num_candidates: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window of ``num_candidates`` words, leftmost on ties."""
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    min_keys = words * np.uint64(0x9E3779B97F4A7C15) & ~position_mask | np.arange(
        len(words), dtype=np.uint64
    )
    width = 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        min_keys[:-step] = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    return (min_keys & position_mask).view(np.int64)


def _find_shard_repeats(passages: pa.Table, min_length: int) -> pa.Table:
    """Return the spans of windows that equal an adjacent window in the shard's suffix array.

    Each passage's index is appended as a separator, so common prefixes do not extend into the next passage.
    """
    delimited = [
        data + i.to_bytes(4, "little")
        for i, data in enumerate(passages["bytes"].to_pylist())
    ]
    data = np.frombuffer(b"".join(delimited), np.uint8)
    sizes = passages["size"].to_numpy()
    starts = np.cumsum(sizes + 4) - sizes - 4
    is_window = np.zeros(len(data), bool)
    is_window[expand_ranges(starts, sizes - min_length + 1)] = True

    suffix_order = suffix_array(data)
    substring_ids = np.cumsum(
        (permuted_lcp_array(data, suffix_order) < min_length)[suffix_order]
    )
    ranks = np.flatnonzero(is_window[suffix_order])
    duplicate_pairs = np.flatnonzero(np.diff(substring_ids[ranks]) == 0)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffix_order[ranks[duplicate_pairs]]] = is_duplicate[
        suffix_order[ranks[duplicate_pairs + 1]]
    ] = True

    first, stop = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    passage_idx = np.searchsorted(starts, first, side="right") - 1
    shift = passages["offset"].to_numpy()[passage_idx] - starts[passage_idx]
    spans = {
        "start": (first + shift).astype(np.int32),
        "end": (stop + shift + min_length - 1).astype(np.int32),
    }
    return pa.table(
        {name: passages[name].take(passage_idx) for name in TEXT_KEY} | spans
    )
