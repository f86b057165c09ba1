"""Line-level deduplication, which removes repeated boilerplate such as menus, footers and licences.

Each sliding window of lines is hashed to 128 bits. The first occurrence of each hash is found with an aggregation, so
very common windows are reduced before the shuffle. The line spans of later occurrences are merged and removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.llm.corpus import TEXT_KEY, let, pack_row, text, text_key, unpack_row
from doseledger.llm.spans import covered, gaps_between, merged_spans, sorted_bounds
from doseledger.operators.joins import skew_join
from doseledger.session import stage

_WINDOW_HASH_COLUMNS = ["hash_a", "hash_b"]
_TRIM_CHARS = " \t\r"


def remove_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Return every input row, removing from its ``text`` any line window that occurs earlier in the corpus.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. A window is
    ``window`` consecutive lines, ignoring blank ones; blank lines inside a window are removed with it. Texts with
    fewer lines are unchanged. Occurrences are ordered by ``doc_id``, then by line number, in the original input.

    Adds ``n_lines``, ``n_removed`` and ``removed_spans`` (half-open ranges of zero-based line numbers). Null text
    stays null and, like empty text, counts as one blank line. Null ids sort last, texts that share an id are ordered
    by hash, and rows with the same id and text are treated as one document and get the same result.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    lines = F.split(text(), "\n")
    windows = stage(
        documents.select(*text_key(), F.inline(_hash_line_windows(lines, window))),
        "line-windows",
    )
    position = F.struct(*TEXT_KEY, "start")
    stats = windows.groupBy(*_WINDOW_HASH_COLUMNS).agg(
        F.min(position).alias("first"), F.count("*").alias("occurrences")
    )
    duplicates = skew_join(
        windows, stats.filter("occurrences > 1"), _WINDOW_HASH_COLUMNS
    ).filter(position != F.col("first"))
    bounds = (
        duplicates.select(*TEXT_KEY, "start", "end")
        .distinct()
        .groupBy(*TEXT_KEY)
        .agg(*sorted_bounds())
    )

    annotated = documents.select(*text_key(), pack_row()).join(bounds, TEXT_KEY, "left")
    annotated = annotated.select(
        "row", "row.text", merged_spans(F.col("starts"), F.col("ends")).alias("spans")
    )
    spans = F.col("spans")
    return unpack_row(
        annotated,
        text=F.when(F.size(spans) == 0, F.col("text")).otherwise(
            let(lines, lambda x: _remove_line_spans(x, spans))
        ),
        n_lines=F.size(lines).cast("long"),
        n_removed=covered(spans),
        removed_spans=spans,
    )


def _hash_line_windows(lines: Column, window: int) -> Column:
    """Return the hash and line span of each sliding window."""
    numbered = F.transform(
        lines,
        lambda line, i: F.struct(
            i.alias("i"), F.btrim(line, F.lit(_TRIM_CHARS)).alias("line")
        ),
    )

    def build_windows(non_blank: Column) -> Column:
        def hash_window(ngram: Column) -> Column:
            hashes = [
                F.xxhash64(F.lit(name), ngram["line"]).alias(name)
                for name in _WINDOW_HASH_COLUMNS
            ]
            return F.struct(
                *hashes,
                ngram[0]["i"].alias("start"),
                (ngram[window - 1]["i"] + 1).alias("end")
            )

        line_ngrams = F.transform(
            non_blank, lambda _, i: F.slice(non_blank, i + 1, window)
        )
        return F.transform(
            F.filter(line_ngrams, lambda ngram: F.size(ngram) == window), hash_window
        )

    return let(F.filter(numbered, lambda entry: entry["line"] != ""), build_windows)


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    slices = F.transform(
        gaps_between(spans, F.size(lines)),
        lambda gap: F.slice(lines, gap["start"] + 1, gap["length"]),
    )
    return F.array_join(F.flatten(slices), "\n")
