"""Parse manually entered strings into typed values. Invalid input becomes null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_SIGNED_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def parse_date(text: Column | str) -> Column:
    """Parse a valid year-month-day date with a four-digit year. Leading zeros on the month and day are optional.

    The regex is needed because a cast alone also accepts ``2024`` and ``2024-01-05 09:30``.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DATE_PATTERN), trimmed.try_cast("date"))


def parse_whole_number(text: Column | str) -> Column:
    """Parse a signed decimal as an integer, rounding half away from zero, so ``01`` is 1 and ``2.5`` is 3."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(_SIGNED_DECIMAL_PATTERN),
        trimmed.try_cast("decimal(38,0)").try_cast("bigint"),
    )
