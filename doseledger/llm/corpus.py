"""Column expressions and conventions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_KEY = ["doc", "version"]


def text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, so that it is safe to decode."""
    return F.make_valid_utf8(text())


def text_key() -> list[Column]:
    """Return the ``TEXT_KEY`` columns, used to join results back to a text even if its id is null or duplicated.

    The key sorts by id, with null ids after all ids below 2^62.
    """
    surrogate_id = F.shiftrightunsigned(F.xxhash64(text()), 2) + F.lit(2**62)
    return [
        F.coalesce(F.col("doc_id").cast("long"), surrogate_id).alias("doc"),
        F.hash(text()).alias("version"),
    ]


def quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def row_hash(df: DataFrame) -> Column:
    """Hash the value and null flag of every column, regardless of data type."""
    return F.xxhash64(
        *[
            part
            for c in map(quoted, df.columns)
            for part in (c.isNull(), c.cast("string"))
        ]
    )


def pack_row() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct in field order. ``results`` replace columns of the same name or are appended."""
    fields = packed.schema["row"].dataType.names
    names = [name.lower() if name.lower() in results else name for name in fields]
    columns = {
        name: F.col("row").getField(field) for name, field in zip(names, fields)
    } | results
    return packed.select(*[column.alias(name) for name, column in columns.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop over an array."""
    return F.transform(F.array(value), body)[0]


def int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
