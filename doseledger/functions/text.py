"""Text normalization. Trimming removes only leading and trailing spaces (U+0020), not tabs or other whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_AFTER_WORD_BREAK = r"(?<=[\s\p{Punct}&&[^']])"
_PLAIN_TITLE_CASE = r"\A(?:[A-Z0-9][a-z0-9]*+(?:[ -]|\z))*+\z"


def title_case(text: Column) -> Column:
    """Convert to title case, treating ASCII whitespace and punctuation other than ``'`` as word boundaries.

    ``smith-jones`` becomes ``Smith-Jones`` and ``O'BRIEN`` becomes ``O'brien``; ``initcap`` gets one or the
    other wrong. Most values are already in title case and skip the per-word transformation.
    """
    words = F.split(F.lower(text), _AFTER_WORD_BREAK)
    capitalised = F.transform(
        words, lambda word: F.overlay(word, F.upper(F.substring(word, 1, 1)), 1, 1)
    )
    return F.when(text.rlike(_PLAIN_TITLE_CASE), text).otherwise(
        F.array_join(capitalised, "")
    )


def tidy_name(text: Column | str) -> Column:
    """Trim a name and convert it to title case."""
    return title_case(F.trim(text))


def normalize_code(text: Column | str) -> Column:
    """Trim a code and convert it to uppercase."""
    return F.upper(F.trim(text))


def blank_to_null(text: Column | str) -> Column:
    """Trim a string, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def full_name(first: Column | str, last: Column | str) -> Column:
    """Join the trimmed first and last names with a space, preserving case. Return null if either is null."""
    return F.concat(F.trim(first), F.lit(" "), F.trim(last))


def is_non_empty(text: Column | str) -> Column:
    """Check whether a string is neither null nor empty. The result is never null."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))
