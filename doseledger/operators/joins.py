"""Join helpers that tolerate skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.sources.files import FileSystem

_MAX_PARTITIONS = 2**31 - 1

# Maximum number of rows that `bloom_filter_rows` broadcasts. The false-positive rate is about 1% at two million keys.
BLOOM_FILTER_WORDS = 2**19

# Maximum total file size of a lookup worth broadcasting to avoid shuffling full dose records.
SMALL_LOOKUP_BYTES = 48 * 2**20


def _clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without moving any data."""
    return rows.coalesce(_MAX_PARTITIONS)


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution (AQE) can split across tasks.

    AQE splits a skewed partition only if both sides read directly from the join's own shuffle, which is not the
    case when a side was just aggregated by the join key. Unless ``forceOptimizeSkewedJoin`` is enabled, it also
    skips the split when a downstream operator reuses the join's partitioning. This function avoids both
    limitations. A lookup that Spark finds to be small is still broadcast.
    """
    joined = _clear_output_partitioning(rows).join(
        _clear_output_partitioning(lookup), on, how
    )
    force_skew_join = (
        rows.sparkSession.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "true"
    )
    return joined if force_skew_join else _clear_output_partitioning(joined)


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``skew_join`` with null-safe key equality, as in ``groupBy``. Right and full joins are not supported."""
    key_aliases = {column: f"__lookup_{column}" for column in on}
    lookup = lookup.withColumnsRenamed(key_aliases)
    condition = reduce(
        and_,
        [
            rows[column].eqNullSafe(lookup[alias])
            for column, alias in key_aliases.items()
        ],
    )
    return skew_join(rows, lookup, condition, how).drop(*key_aliases.values())


def bloom_filter_rows(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter ``rows`` by a broadcast Bloom filter of ``keys``, without shuffling them. ``left_anti`` gives the complement.

    Each key sets three bits in a table of bounded size. More keys raise the false-positive rate, but there are no
    false negatives, and rows with equal ``on`` values always get the same result. Matching is null-safe. The key
    columns must have the same types on both sides.
    """
    hash_sql = f"xxhash64({', '.join(f'`{column}`' for column in on)})"
    word_index = F.expr(f"pmod({hash_sql}, {BLOOM_FILTER_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
            for offset in (40, 46, 52)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("__word")).agg(
        F.bit_or(mask).alias("__bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("__word")) & (mask.bitwiseAND(F.col("__bits")) == mask),
        how,
    )


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether auto-broadcast is enabled and ``lookup`` reads files totalling at most ``SMALL_LOOKUP_BYTES``."""
    spark = lookup.sparkSession
    paths = [unquote(path) for path in lookup.inputFiles()]
    if not paths or spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    return all(
        total_bytes <= SMALL_LOOKUP_BYTES
        for total_bytes in accumulate(
            FileSystem(spark, path).size(path) for path in paths
        )
    )
