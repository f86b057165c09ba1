"""Pack short columns into one string to reduce shuffle size, since their per-field overhead exceeds their data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def pack_columns(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` into one string. Packed strings are equal only if all values are null-safe equal.

    For string columns, the encoding also preserves sort order (ascending, nulls last).
    """
    escaped = [
        f"replace(replace(string(`{name}`), chr(1), '\\001\\003'), chr(0), '\\001\\002')"
        for name in columns
    ]
    encoded = [f"coalesce('=' || {value}, '~')" for value in escaped]
    return F.expr(f"concat_ws(chr(0), {', '.join(encoded)})")


def unpack_columns(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Reverse ``pack_columns``, replacing ``column`` with the string, numeric and date columns in ``schema``."""

    def decode_field(index: int) -> str:
        escaped = (
            f"if(`{column}`[{index}] = '~', NULL, substring(`{column}`[{index}], 2))"
        )
        return (
            f"replace(replace({escaped}, '\\001\\002', chr(0)), '\\001\\003', chr(1))"
        )

    decoded = {
        field.name: F.expr(decode_field(index)).cast(field.dataType)
        for index, field in enumerate(schema)
    }
    return (
        df.withColumn(column, F.split(column, "\0")).withColumns(decoded).drop(column)
    )


def digest(columns: Sequence[str]) -> Column:
    """Return a SHA-256 row hash truncated to 128 bits. Collision probability is 10^-15 for a trillion distinct rows."""
    return F.unhex(F.substring(F.sha2(pack_columns(columns), 256), 1, 32))
