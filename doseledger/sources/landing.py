"""Landing zone ingestion: read files as numbered lines, then produce raw rows, rejected lines and a load report.

Lines have the columns ``file_name, line_no, line, landed_at``. Each line is parsed independently, so malformed
quoting in one record never corrupts the next.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from doseledger.functions.csv_lines import (
    field_value,
    is_readable,
    split_fields,
    without_carriage_return,
)
from doseledger.operators.joins import skew_join
from doseledger.schemas import FEEDS, LOADED_AT, SOURCE_FILE, Feed
from doseledger.sources.files import FileSystem

# By default, a file stream ignores files a week older than its newest. Late-arriving files must always be loaded.
MAX_FILE_AGE = "36500d"

# Metadata that identifies a version of a file without reading its content.
FILE_METADATA_COLUMNS = ["file_path", "file_size", "file_modification_time"]


def matches_feed(feed: Feed) -> Column:
    """Return whether ``file_name`` contains the feed's name (case-sensitive)."""
    return F.col("file_name").contains(feed.name)


def scan_files(
    reader: DataFrameReader | DataStreamReader, folder: str, feeds: Sequence[Feed] = ()
) -> DataFrame:
    """Read unnumbered lines from the plain and compressed files of ``feeds`` (default: all files)."""
    feed_names = ",".join(feed.name for feed in feeds)
    pattern = f"*{{{feed_names}}}*" if feeds else "*"
    options = {
        "lineSep": "\n",
        "pathGlobFilter": pattern,
        "recursiveFileLookup": "true",
        "maxFileAge": MAX_FILE_AGE,
    }
    return (
        reader.schema("line string")
        .options(**options)
        .text(folder)
        .select(
            "line",
            *[
                f"_metadata.{name}"
                for name in (*FILE_METADATA_COLUMNS, "file_block_start")
            ],
        )
    )


def list_files(
    spark: SparkSession, folder: str, receipts: DataFrame | None = None
) -> DataFrame:
    """Return the ``FILE_METADATA_COLUMNS`` and ``file_name`` of every non-empty file without reading its content."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    metadata_df = files_df.select(
        *[f"_metadata.{name}" for name in FILE_METADATA_COLUMNS]
    ).withColumn("stored_name", _stored_name())
    if receipts is None:
        return metadata_df.withColumnRenamed("stored_name", "file_name")
    joined_df = metadata_df.join(receipts, "stored_name", "left")
    return joined_df.select(
        *FILE_METADATA_COLUMNS,
        F.coalesce("file_name", "stored_name").alias("file_name"),
    )


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the folders and feed files that Spark skips because their names start with ``_`` or ``.``."""
    fs = FileSystem(spark, folder)
    hidden_paths = []
    glob_prefix = ""
    while fs.matches(folder, f"{glob_prefix}*"):
        for status in fs.matches(folder, f"{glob_prefix}[_.]*"):
            path = status.getPath().toString()
            name = path.rpartition("/")[2]
            if not name.endswith(".crc") and (
                any(feed.name in name for feed in FEEDS) or status.isDirectory()
            ):
                hidden_paths.append(path)
        glob_prefix += "[^_.]*/"
    return sorted(hidden_paths)


def _stored_name() -> Column:
    return F.expr(
        "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B'))"
    )


def with_scan_position(scanned_df: DataFrame) -> DataFrame:
    """Add a ``position`` column in scan order. Tasks read their blocks in order, so it is stable across retries."""
    return scanned_df.withColumn("position", F.monotonically_increasing_id())


def file_blocks(
    positioned_df: DataFrame, receipts: DataFrame | None = None
) -> DataFrame:
    """Return one row per file block, with the file name, arrival time and offset from position to line number.

    ``receipts`` has one row per ``stored_name``, with the sender's original ``file_name``, its ``landed_at``, and
    its ``line_offset`` within that original file. A file without a receipt falls back to its stored name and its
    modification time in UTC.
    """
    blocks_df = positioned_df.groupBy(*FILE_METADATA_COLUMNS, "file_block_start").agg(
        F.min("position").alias("first_position"), F.count("*").alias("lines")
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    modified_utc_sql = "timestampadd(MICROSECOND, unix_micros(file_modification_time), TIMESTAMP_NTZ '1970-01-01')"
    blocks_df = blocks_df.select(
        *FILE_METADATA_COLUMNS,
        "file_block_start",
        "lines",
        (
            F.sum("lines").over(file_window)
            - F.col("lines")
            - F.col("first_position")
            + 1
        ).alias("to_line_no"),
        _stored_name().alias("stored_name"),
        F.expr(modified_utc_sql).alias("modified_at"),
    )
    if receipts is None:
        return blocks_df.withColumnsRenamed(
            {"stored_name": "file_name", "modified_at": "landed_at"}
        )
    return blocks_df.join(receipts, "stored_name", "left").withColumns(
        {
            "file_name": F.coalesce("file_name", "stored_name"),
            "landed_at": F.coalesce("landed_at", "modified_at"),
            "to_line_no": F.col("to_line_no") + F.coalesce("line_offset", F.lit(0)),
        }
    )


def number_lines(
    positioned_df: DataFrame, blocks_df: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Add the file name, arrival time and line number to each scanned line, without sorting any file."""
    line_no = (F.col("position") + F.col("to_line_no")).alias("line_no")
    joined_df = skew_join(positioned_df, blocks_df, ["file_path", "file_block_start"])
    return joined_df.select("file_name", line_no, "line", "landed_at", *extra_columns)


def read_lines(
    spark: SparkSession, folder: str, receipts: DataFrame | None = None
) -> DataFrame:
    """Read all lines in a landing folder, numbered from 1 within each file."""
    positioned_df = with_scan_position(scan_files(spark.read, folder))
    return number_lines(positioned_df, file_blocks(positioned_df, receipts))


def _record() -> Column:
    return without_carriage_return(F.col("line"))


def parse_feed_rows(data_lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse non-header lines into raw rows for one feed. Short records are padded and long ones truncated."""
    records_df = data_lines_df.filter(matches_feed(feed)).withColumn(
        "record", _record()
    )
    valid_df = records_df.filter((F.col("record") != "") & is_readable(F.col("record")))
    return valid_df.withColumn("fields", split_fields(F.col("record"))).select(
        *[
            field_value(F.col("fields"), position).alias(name)
            for position, name in enumerate(feed.fields)
        ],
        F.col("landed_at").alias(LOADED_AT),
        F.col("file_name").alias(SOURCE_FILE),
    )


def unreadable(lines_df: DataFrame) -> DataFrame:
    """Return the feed file lines that have malformed quoting, unchanged."""
    return lines_df.filter(
        F.greatest(*[matches_feed(feed) for feed in FEEDS]) & ~is_readable(_record())
    )


def _header_line_numbers(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("file_name").agg(F.min("line_no").alias("header_no"))


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return malformed lines for their senders to fix. Headers are never loaded, so they are never rejected."""
    malformed_df = skew_join(
        unreadable(lines_df), _header_line_numbers(lines_df), "file_name"
    )
    return malformed_df.filter(F.col("line_no") > F.col("header_no")).select(
        lines_df.columns
    )


def file_report(lines_df: DataFrame) -> DataFrame:
    """Count loaded, rejected, padded and truncated records per file and feed. Files matching no feed report zero."""
    record = F.col("record")
    parsed_df = lines_df.withColumn("record", _record()).select(
        "file_name",
        "line_no",
        (record != "").alias("filled"),
        F.when(is_readable(record), F.size(split_fields(record))).alias("fields"),
    )
    line_counts_df = (
        skew_join(parsed_df, _header_line_numbers(lines_df), "file_name")
        .groupBy(
            "file_name",
            "fields",
            (F.col("filled") & (F.col("line_no") > F.col("header_no"))).alias(
                "is_record"
            ),
        )
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"))
    )
    feed_matches = [
        F.when(
            matches_feed(feed),
            F.struct(
                F.lit(feed.name).alias("feed"),
                F.lit(len(feed.fields)).alias("expected"),
            ),
        )
        for feed in FEEDS
    ]
    is_feed_record = F.col("is_record") & F.col("feed").isNotNull()

    def count_records(condition: Column) -> Column:
        return F.sum(F.when(is_feed_record & condition, F.col("lines")).otherwise(0))

    return (
        line_counts_df.select(
            "*", F.inline_outer(F.array_compact(F.array(*feed_matches)))
        )
        .groupBy("file_name", "feed")
        .agg(
            count_records(F.lit(True)).alias("records"),
            count_records(F.isnotnull("fields")).alias("rows_loaded"),
            count_records(F.isnull("fields")).alias("rows_rejected"),
            count_records(F.col("fields") < F.col("expected")).alias("short_rows"),
            count_records(F.col("fields") > F.col("expected")).alias("long_rows"),
            F.min(
                F.when(is_feed_record & F.isnull("fields"), F.col("first_line"))
            ).alias("first_rejected_line"),
        )
    )
