"""Top-N, deduplication and ranking within groups, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.operators.joins import null_safe_join


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with the row number in ``place``. Null keys form their own group.

    For a small ``n`` Spark also applies the limit before the shuffle, so a hot key sends at most ``n`` rows per
    input partition. The leading hash lets both sorts compare one number instead of ids with a common prefix.
    """
    window = Window.partitionBy(F.xxhash64(*key_cols), *key_cols).orderBy(*order_by)
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= n
    )


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``."""
    return top_n_per_key(df, key_cols, order_by, 1).drop("place")


def keep_first_in_key_order(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like ``keep_first``, but sort by the unhashed key so similar rows compress well in the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")


def rank_descending(
    df: DataFrame, group_cols: Sequence[str], measure: str, totals: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``rank`` in its group (ties share a rank), the ``group_size``, and ``group_<name>`` sums.

    ``measure`` is a count. The window runs over its distinct values rather than over the rows: counts that
    sum to N have at most sqrt(2N) + 1 distinct values, regardless of group size.
    """
    histogram = df.groupBy(*group_cols, measure).agg(
        F.count("*").alias("group_size"),
        *[F.sum(name).alias(f"group_{name}") for name in totals],
    )
    window = Window.partitionBy(*group_cols).orderBy(F.desc(measure))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = ["group_size", *[f"group_{name}" for name in totals]]
    ranks = histogram.select(
        *group_cols,
        measure,
        (F.coalesce(F.sum("group_size").over(preceding_window), F.lit(0)) + 1).alias(
            "rank"
        ),
        *[F.sum(name).over(full_window).alias(name) for name in sum_cols],
    )
    return null_safe_join(df, ranks, [*group_cols, measure])
