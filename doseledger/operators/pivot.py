"""Pivoting on free text, whose values may be empty, differ only in case, or be invalid as column names."""

import re
from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.session import truncate_lineage


def column_names(labels: Sequence[str], reserved: Sequence[str]) -> list[str]:
    """Sanitize labels into column names that are unique ignoring case, since Spark is case-insensitive."""
    names = []
    used = {name.lower() for name in reserved}
    for label in labels:
        name = base_name = re.sub(r"[^A-Za-z0-9-]+", "_", label).strip("_") or "blank"
        suffix = 1
        while name.lower() in used:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used.add(name.lower())
        names.append(name)
    return names


def zero_filled_counts(df: DataFrame, index: str, label: str, count: str) -> DataFrame:
    """Sum ``count`` for every combination of ``index`` and non-null ``label``, filling missing combinations with 0.

    There may be any number of labels. The ``index`` values are collected into a single array, so they must have
    bounded cardinality (e.g. months).
    """
    sums = truncate_lineage(
        df.dropna(subset=label).groupBy(index, label).agg(F.sum(count).alias(count))
    )
    index_values = sums.agg(F.collect_set(index)).scalar()
    grid = (
        sums.select(label)
        .distinct()
        .withColumn(index, index_values)
        .select(F.explode(index).alias(index), label)
    )
    return grid.join(sums, [index, label], "left").fillna(0, [count])


def pivot_in_chunks(
    cells: DataFrame, index: str, label: str, count: str, width: int = 1000
) -> Iterator[DataFrame]:
    """Pivot ``zero_filled_counts`` output to one row per ``index`` and one column per label, in chunks of ``width``.

    Each column stores its original label in its metadata. Empty input yields a single empty DataFrame.
    """
    sorted_labels = (
        row[label]
        for row in cells.select(label).distinct().orderBy(label).toLocalIterator()
    )
    labels: Sequence[str] = ()
    for labels in batched(sorted_labels, width):
        values = F.sort_array(F.collect_list(F.struct(label, count)))[count].alias(
            "values"
        )
        chunk = (
            cells.filter(F.col(label).between(labels[0], labels[-1]))
            .groupBy(index)
            .agg(values)
        )
        aliases = enumerate(zip(labels, column_names(labels, [index])))
        columns = [
            F.col("values")[i].alias(name, metadata={label: value})
            for i, (value, name) in aliases
        ]
        yield chunk.select(index, *columns)
    if not labels:
        yield cells.select(index)
