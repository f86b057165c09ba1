"""Array expressions for merging and removing half-open spans."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,end:int>>"


def sorted_bounds() -> list[Column]:
    """Return aggregates that collect ``start`` and ``end`` into independently sorted ``starts`` and ``ends`` arrays."""
    return [
        F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
        for bound in ("start", "end")
    ]


def merged_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping and adjacent spans. Null input returns an empty array.

    With starts and ends sorted independently, a merged span ends exactly where the next start exceeds the current end.
    """
    span_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    span_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    merged = F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.coalesce(merged.cast(SPANS_TYPE), F.array().cast(SPANS_TYPE))


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the ranges in [0, ``length``) not covered by merged ``spans``, as (start, length). Some may be empty."""

    def gap_before(i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        return F.struct(
            start.alias("start"),
            (F.coalesce(F.get(spans, i)["start"], length) - start).alias("length"),
        )

    return F.transform(F.sequence(F.lit(0), F.size(spans)), gap_before)


def covered(spans: Column) -> Column:
    """Return the total length of merged ``spans``."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
