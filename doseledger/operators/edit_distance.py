"""Edit-distance similarity join within blocks, avoiding all-pairs comparison in large blocks.

If a text is split into 2k + 1 segments, k edits leave at least k + 1 of them intact, though possibly shifted. Each
text is therefore indexed by every combination of k + 1 segments, and probes the index with every combination at
every possible shift. There are no false negatives, and the number of keys is independent of the text length.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.operators.joins import skew_join

# The length difference (probe text minus indexed text), and the (segment, shift) pair of each intact segment.
Alignment = tuple[int, tuple[tuple[int, int], ...]]


def similar_texts(
    texts: DataFrame, max_edits: int, large_block_threshold: int = 4096
) -> DataFrame:
    """Return ``block, text_a, text_b, distance`` for each unordered pair in a block within ``max_edits`` edits.

    ``texts`` must hold distinct ``block, text`` rows. Self-pairs are included. In blocks of at most
    ``large_block_threshold`` texts, direct comparison is cheaper than generating segment keys, because a character
    bitmask prefilter rejects most pairs: each edit removes at most one character and adds at most one.
    """
    sized = skew_join(texts, texts.groupBy("block").count(), "block").withColumn(
        "letters", _character_bitmask()
    )
    small_blocks = sized.filter(F.col("count") <= large_block_threshold)
    large_blocks = sized.filter(F.col("count") > large_block_threshold)
    alignments = _enumerate_alignments(max_edits)
    unshifted = [
        (length_diff, intact)
        for length_diff, intact in alignments
        if not length_diff and not any(shift for _, shift in intact)
    ]
    direct_keys = small_blocks.selectExpr("block", "text", "letters", "0L AS key")
    index_keys = direct_keys.union(
        _build_segment_keys(large_blocks, unshifted, max_edits)
    ).toDF("block", "filed", "filed_letters", "key")
    probe_keys = direct_keys.union(
        _build_segment_keys(large_blocks, alignments, max_edits)
    )
    lower_bound = F.expr(
        "greatest(bit_count(letters & ~filed_letters), bit_count(filed_letters & ~letters))"
    )
    return (
        skew_join(probe_keys, index_keys, ["key", "block"])
        .select(
            "block",
            F.least("text", "filed").alias("text_a"),
            F.greatest("text", "filed").alias("text_b"),
            F.when(
                lower_bound <= max_edits, F.levenshtein("text", "filed", max_edits)
            ).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _character_bitmask() -> Column:
    """Encode the set of characters in ``text`` as a 64-bit mask. Different characters may map to the same bit."""
    return F.expr(
        "aggregate(split(text, ''), 0L, (seen, letter) -> seen | shiftleft(1L, ascii(letter) & 63))"
    )


def _enumerate_alignments(max_edits: int) -> list[Alignment]:
    segments = range(2 * max_edits + 1)
    alignments = set()
    for edited in combinations(segments, max_edits):
        for length_deltas in product(
            range(-max_edits, max_edits + 1), repeat=max_edits
        ):
            if sum(map(abs, length_deltas)) <= max_edits and sum(length_deltas) >= 0:
                delta_by_segment = dict(zip(edited, length_deltas))
                shifts = [
                    sum(delta_by_segment.get(earlier, 0) for earlier in range(segment))
                    for segment in segments
                ]
                alignments.add(
                    (
                        sum(length_deltas),
                        tuple(
                            (i, shifts[i])
                            for i in segments
                            if i not in delta_by_segment
                        ),
                    )
                )
    return sorted(alignments)


def _build_segment_keys(
    texts: DataFrame, alignments: list[Alignment], max_edits: int
) -> DataFrame:
    """Return one row per text and alignment, keyed by a hash of the indexed text's length and the intact segments."""
    num_segments = 2 * max_edits + 1
    rows = [
        ", ".join(map(str, [length_diff, *sum(intact, ())]))
        for length_diff, intact in alignments
    ]
    aliases = ", ".join(f"segment_{i}, shift_{i}" for i in range(max_edits + 1))
    aligned = texts.selectExpr(
        "block", "text", "letters", "length(text) AS size"
    ).selectExpr(
        "*",
        f"inline(array({', '.join(f'struct({row})' for row in rows)})) AS (extra, {aliases})",
    )

    def segment_sql(i: int) -> str:
        start, end = (
            f"int((segment_{i} + {offset}) * (size - extra) div {num_segments})"
            for offset in (0, 1)
        )
        return f"segment_{i}, substring(text, {start} + shift_{i} + 1, {end} - {start})"

    segment_exprs = ", ".join(segment_sql(i) for i in range(max_edits + 1))
    return aligned.selectExpr(
        "block", "text", "letters", f"xxhash64(size - extra, {segment_exprs}) AS key"
    )
