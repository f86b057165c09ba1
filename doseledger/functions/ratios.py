"""Ratios that use decimal arithmetic for deterministic rounding, so 201 / 200 is 1.01 on every machine."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_decimal(count: Column | str) -> Column:
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(18,0)")


def _round_two_decimals(value: Column, half_even: bool) -> Column:
    return (F.bround(value, 2) if half_even else F.round(value, 2)).cast("double")


def ratio(part: Column | str, whole: Column | str) -> Column:
    """Divide two counts, rounding half away from zero to two decimal places. Return null if ``whole`` is 0."""
    return _round_two_decimals(
        F.try_divide(_to_decimal(part), _to_decimal(whole)), half_even=False
    )


def percentage(
    part: Column | str, whole: Column | str, *, half_even: bool = False
) -> Column:
    """Return one count as a percentage of another to two decimal places, or null if ``whole`` is 0.

    Stored tables round half away from zero. Dashboard rollups round half to even.
    """
    return _round_two_decimals(
        F.try_divide(_to_decimal(part) * 100, _to_decimal(whole)), half_even
    )


def point_difference(rate: Column, other: Column) -> Column:
    """Subtract two rounded percentages as decimals to avoid floating-point error."""
    return (rate.cast("decimal(9,2)") - other.cast("decimal(9,2)")).cast("double")
