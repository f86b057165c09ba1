"""Sort-based exact deduplication, using only DataFrame functions.

The normalised bytes are range-partitioned on sampled bounds, Spark's external sort makes equal texts adjacent, and
each row is compared in full with the previous one. Equality is never decided by a hash.

A range bound consists of a text's prefix, hash and id. This keeps bounds small and lets a very large duplicate group
span many partitions. Runs at a partition boundary are merged afterwards, again by comparing their full content.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.llm.corpus import pack_row, text, unpack_row
from doseledger.llm.ranges import (
    array_literal,
    to_sortable_hex,
    range_partition_id,
    sample_range_bounds,
)
from doseledger.session import stage

KeepStrategy = Literal["smallest", "largest"]
_SPLITTER_BYTES = 16


def exact_duplicates(
    documents: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they are identical after lower-casing A to Z. Null and empty texts form one group. Exactly
    one row per group is kept, the one whose id is selected by ``keep``, even if that row is itself duplicated. Null
    ids rank last.
    """
    flagged = _verdicts(documents, keep, carried=[])
    return flagged.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` marks as kept, with all input columns."""
    return unpack_row(_verdicts(documents, keep, carried=[pack_row()]).filter("kept"))


def _normalised_text() -> Column:
    """Lower-case A to Z and cast to binary. For ASCII, ``lower`` is equivalent to ``translate`` and much faster."""
    is_ascii = F.octet_length(text()) == F.char_length(text())
    lowercased = F.translate(text(), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text())).otherwise(lowercased).cast("binary")


def _stem(content: Column) -> Column:
    """Return the range key prefix shared by equal texts."""
    return F.concat_ws(
        " ",
        F.hex(F.substring(content, 1, _SPLITTER_BYTES)),
        to_sortable_hex(F.xxhash64(content)),
    )


def _range_key(content: Column) -> Column:
    return F.concat_ws(" ", _stem(content), to_sortable_hex(F.col("doc_id")))


def _verdicts(
    documents: DataFrame, keep: KeepStrategy, carried: list[Column]
) -> DataFrame:
    id_agg, id_order = {
        "smallest": (F.min, F.asc_nulls_last),
        "largest": (F.max, F.desc_nulls_last),
    }[keep]
    runs = stage(_sorted_runs(documents, id_order("doc_id"), carried), "sorted-runs")
    merged_runs = (
        runs.filter(F.col("border_content").isNotNull())
        .groupBy("border_content")
        .agg(
            id_agg("run_best").alias("whole_best"),
            F.sum("run_size").alias("whole_size"),
            F.collect_list(F.struct("range", "run")).alias("runs"),
        )
        .select(F.inline("runs"), "whole_best", "whole_size")
    )
    keep_id = F.coalesce("whole_best", "run_best")
    return runs.join(merged_runs, ["range", "run"], "left").withColumns(
        {
            "keep_id": keep_id,
            "group_size": F.coalesce("whole_size", "run_size"),
            "kept": F.col("opens_run") & F.col("run_best").eqNullSafe(keep_id),
        }
    )


def _sorted_runs(
    documents: DataFrame, id_order: Column, carried: list[Column]
) -> DataFrame:
    """Assign each row to a run of equal texts within its range partition. Only boundary runs retain their content."""
    range_bounds = sample_range_bounds(documents, _range_key(_normalised_text()))
    content = F.col("content")
    content_window = Window.partitionBy("range").orderBy(content, id_order)
    running_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lower, upper = (
        F.get(array_literal(range_bounds, "string"), F.col("range") + offset)
        for offset in (-1, 0)
    )
    at_boundary = lower.startswith(_stem(content)) | upper.startswith(_stem(content))
    return (
        documents.select("doc_id", _normalised_text().alias("content"), *carried)
        .withColumn("range", range_partition_id(_range_key(content), range_bounds))
        .repartitionById(len(range_bounds) + 1, "range")
        .withColumn(
            "opens_run", ~content.eqNullSafe(F.lag(content).over(content_window))
        )
        .withColumns(
            {
                "run": F.count_if("opens_run").over(running_window),
                "sha256": F.unhex(F.sha2(content, 256)),
                "border_content": F.when(F.col("opens_run") & at_boundary, content),
            }
        )
        .drop("content")
        .withColumns(
            {
                "run_size": F.count("*").over(Window.partitionBy("range", "run")),
                "run_best": F.max(F.when(F.col("opens_run"), F.col("doc_id"))).over(
                    Window.partitionBy("range", "run")
                ),
            }
        )
    )
