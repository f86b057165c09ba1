"""Weighted aggregations, where a row's weight is its multiplicity.

Duplicate patient or provider ids cause join fan-out on events. Reports track the multiplicity in a ``copies`` column
instead of materializing the duplicates, and a refresh uses the same column with -1 for a retracted row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT_COLUMN = "copies"


def with_row_weights(df: DataFrame) -> DataFrame:
    """Add a ``copies`` column with a default weight of 1 if it is missing."""
    return df if WEIGHT_COLUMN in df.columns else df.withColumn(WEIGHT_COLUMN, F.lit(1))


def weighted_count(condition: Column | None = None) -> Column:
    """Return a weighted ``count``, or ``count_if`` when given a condition. The result is never null."""
    weight = (
        F.col(WEIGHT_COLUMN)
        if condition is None
        else F.when(condition, F.col(WEIGHT_COLUMN))
    )
    return F.coalesce(F.sum(weight), F.lit(0))


def weighted_sum(value: Column) -> Column:
    """Return a weighted ``sum``. The result is never null."""
    return F.coalesce(F.sum(value * F.col(WEIGHT_COLUMN)), F.lit(0))


def multiset_diff(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed from ``old_df`` to ``new_df``, with the delta in ``copies``."""
    signed_df = old_df.withColumn(WEIGHT_COLUMN, F.lit(-1)).unionByName(
        new_df.withColumn(WEIGHT_COLUMN, F.lit(1))
    )
    return (
        signed_df.groupBy(*old_df.columns)
        .agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
        .filter(F.col(WEIGHT_COLUMN) != 0)
    )
