"""Deterministic global shuffle into shards, using only DataFrame functions.

Rows are numbered in id order, and a Feistel permutation maps each row number to a position. The shard and slot are
derived arithmetically from the position, so no shard is ever collected in a single task, and a reader can compute
which row is in any slot without an index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.llm.corpus import int_div, row_hash, unpack_row
from doseledger.llm.feistel import permute, unpermute
from doseledger.llm.ranges import to_sortable_hex, number_rows


def assign_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row. Slots are contiguous from 0 within each shard.

    Shard row counts differ by at most one. The result depends only on the rows, ``shards`` and ``seed``, not on
    storage layout or partitioning. Rows with a null or duplicate id each get their own slot: null ids are
    numbered first, and ties are broken by a hash of the whole row.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    sort_key = F.concat_ws(
        " ",
        F.coalesce(to_sortable_hex(F.col("doc_id")), F.lit("")),
        to_sortable_hex(row_hash(documents)),
    )
    numbered, num_rows = number_rows(documents, sort_key)
    permuted = numbered.withColumn(
        "position", permute(F.col("number"), F.lit(max(num_rows, 1)), F.lit(seed))
    )
    position = F.col("position")
    return unpack_row(
        permuted,
        row_number=F.col("number"),
        shard=(position % shards).cast("int"),
        slot=int_div(position, shards),
    )


def row_number_at(
    shard: Column, slot: Column, num_rows: int, shards: int, seed: int = 0
) -> Column:
    """Return the ``row_number`` that ``assign_shards`` maps to a shard and slot, for a table of ``num_rows`` rows."""
    return unpermute(slot * shards + shard, F.lit(num_rows), F.lit(seed))


def write_shards(
    documents: DataFrame,
    output_dir: str,
    shards: int,
    seed: int = 0,
    rows_per_file: int = 50_000,
) -> None:
    """Write Parquet to a new ``output_dir``, partitioned as ``shard=S/part=P``, each with consecutive slots in order."""
    sharded_df = assign_shards(documents, shards, seed).withColumn(
        "part", int_div(F.col("slot"), rows_per_file)
    )
    sorted_df = sharded_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_dir)
