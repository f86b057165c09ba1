"""Range partitioning with sampled bounds, exposing the partition id as a column for windows and joins."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.llm.corpus import let, pack_row, get_shuffle_partitions

_SAMPLES_PER_RANGE = 40
_MAX_SAMPLES = 2_000_000


def to_sortable_hex(number: Column) -> Column:
    """Encode a long as 16 hex characters whose lexicographic order matches numeric order."""
    return F.lpad(F.hex(number.cast("long").bitwiseXOR(F.lit(-(2**63)))), 16, "0")


def array_literal(values: Sequence[str | int], element_type: str) -> Column:
    """Build an array literal, sending all values to the JVM in one call. Values must not contain commas."""
    joined = F.lit(",".join(map(str, values)))
    return (F.split(joined, ",") if values else F.array()).cast(
        f"array<{element_type}>"
    )


def sample_range_bounds(df: DataFrame, key: Column) -> list[str]:
    """Return sorted bounds on the string ``key`` that split ``df`` into about one even range per shuffle partition.

    Sampling only affects how balanced the ranges are, never the results.
    """
    n_ranges = get_shuffle_partitions(df)
    fraction = min(
        1.0, min(_MAX_SAMPLES, n_ranges * _SAMPLES_PER_RANGE) / max(df.count(), 1)
    )
    keys = sorted(row[0] for row in df.sample(fraction, seed=0).select(key).collect())
    return (
        sorted({keys[i * len(keys) // n_ranges] for i in range(1, n_ranges)})
        if keys
        else []
    )


def range_partition_id(key: Column, bounds: list[str]) -> Column:
    """Return the number of bounds less than or equal to ``key``, using binary search."""
    bounds_array = array_literal(bounds, "string")
    strides = array_literal(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(bounds_array, index + stride - 1) <= target, index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)

    return let(key, binary_search)


def number_rows(df: DataFrame, key: Column) -> tuple[DataFrame, int]:
    """Return each packed ``row`` with its zero-based ``number`` in ``key`` order, and the total row count.

    Rows are numbered within each range partition, then offset by the cumulative size of the preceding partitions.
    """
    bounds = sample_range_bounds(df, key)
    keyed_df = df.select(pack_row(), key.alias("key")).withColumn(
        "range", range_partition_id(F.col("key"), bounds)
    )
    range_sizes = dict(keyed_df.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (range_sizes.get(index, 0) for index in range(len(bounds) + 1)), initial=0
        )
    )
    local_index = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    global_index = F.get(array_literal(offsets, "long"), F.col("range")) + F.col(
        "place"
    )
    indexed_df = keyed_df.repartitionById(len(bounds) + 1, "range").withColumn(
        "place", local_index
    )
    return indexed_df.select("row", global_index.alias("number")), offsets[-1]
