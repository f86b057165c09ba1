"""Filter a large table to the ids affected by a batch."""

from functools import cached_property, reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.operators.joins import bloom_filter_rows, skew_join

# Maximum number of ids to inline for predicate pushdown, which lets Parquet skip row groups and pages.
MOST_LISTED = 300

# Spark pushes down a longer IN list only as a min/max range.
_IDS_PER_LIST = 10


def hash_bucket(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


class IdSet:
    """The distinct non-null ids from single-column DataFrames. The set's size affects the query plan, not correctness.

    If false positives are acceptable, ``exact=False`` filters rows with a Bloom filter alone and avoids shuffling
    them. The false-positive ids are the same for every table.
    """

    def __init__(self, *sources: DataFrame, exact: bool = True):
        self._mentions = reduce(DataFrame.union, sources).toDF("id").dropna()
        self._ids = self._mentions.distinct()
        self._exact = exact

    @cached_property
    def listed(self) -> list[str] | None:
        """The sorted ids, or None above ``MOST_LISTED``. An approximate count avoids the shuffle for clearly large sets."""
        if (
            self._mentions.agg(F.approx_count_distinct("id", 0.1)).first()[0]
            > 2 * MOST_LISTED
        ):
            return None
        id_rows = self._ids.orderBy("id").take(MOST_LISTED + 1)
        return [row.id for row in id_rows] if len(id_rows) <= MOST_LISTED else None

    def may_hold(self, column: str) -> Column:
        """Return a pushdown predicate that matches the ids, or a literal true if there are too many to inline."""
        if self.listed is None:
            return F.lit(True)
        return reduce(
            or_,
            [
                F.col(column).isin(*chunk)
                for chunk in batched(self.listed, _IDS_PER_LIST)
            ],
            F.lit(False),
        )

    def narrow(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` value is in the set."""
        if self.listed is not None:
            return rows.filter(self.may_hold(column))
        candidates = bloom_filter_rows(rows, self._mentions.toDF(column), [column])
        if not self._exact:
            return candidates
        return skew_join(
            candidates,
            self._ids.toDF("__id"),
            F.col(column) == F.col("__id"),
            "left_semi",
        )

    def exclude(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows that ``narrow`` filters out."""
        if self.listed is not None:
            return rows.filter(F.isnull(column) | ~self.may_hold(column))
        if not self._exact:
            return bloom_filter_rows(
                rows, self._mentions.toDF(column), [column], "left_anti"
            )
        return skew_join(
            rows, self._ids.toDF("__id"), F.col(column) == F.col("__id"), "left_anti"
        )

    def buckets(self, buckets: int) -> list[int]:
        """Return the hash buckets that contain any of the ids, or all buckets if false positives are possible."""
        if not self._exact and self.listed is None:
            return list(range(buckets))
        return [
            row[0]
            for row in self._ids.select(hash_bucket("id", buckets)).distinct().collect()
        ]
