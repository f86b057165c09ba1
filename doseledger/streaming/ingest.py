"""Exactly-once file ingestion into the raw tables, from landed CSV files or an inbox of raw rows."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doseledger.functions.dates import timestamp_ntz_literal
from doseledger.functions.weights import WEIGHT_COLUMN, with_row_weights
from doseledger.operators.id_set import IdSet
from doseledger.operators.ranking import keep_first
from doseledger.schemas import (
    FEEDS,
    HIDDEN_FILES,
    LOAD_KEY,
    LOADED_FILES,
    REJECTED_LINES,
    Feed,
)
from doseledger.session import map_concurrently, set_aside
from doseledger.sources import landing
from doseledger.sources.spanning import join_spanning_lines
from doseledger.sources.tables import Warehouse
from doseledger.streaming.batches import Batch, start_stream

# Limits the micro-batch size and the amount of work lost if the stream is interrupted.
BYTES_PER_BATCH = 32 * 2**30

# A compressed file is read by a single task. If it has more lines than this and skews the batch, its lines are
# rebalanced before parsing.
SMALL_LOAD_MAX_LINES = 100_000


def create_raw_tables(warehouse: Warehouse) -> None:
    """Create an empty raw table for each feed that does not have one yet."""
    for feed in FEEDS:
        table = warehouse.table(feed.table)
        if table.latest() is None:
            table.create(feed.schema)


def start_landing_stream(
    warehouse: Warehouse,
    folder: str,
    *,
    feeds: Sequence[Feed] = FEEDS,
    receipts: DataFrame | None = None,
    multiline: bool = False,
    after_batch: Callable[[], object] | None = None,
    every: timedelta | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Load the files of ``feeds`` into their raw tables and quarantine malformed lines.

    New files are read as a stream. Overwritten files are detected at startup and, in a long-running stream, before
    each batch; if their content has changed, their rows replace those loaded earlier. ``audit.loaded_files`` records
    each file's status, and ``quarantine.hidden_files`` lists the paths Spark ignores. With ``multiline``, quoted
    fields may span lines. The landing folder is never modified.
    """
    loader = _Loader(warehouse, folder, feeds, receipts, multiline)

    def process_batch(batch: Batch) -> None:
        if every:
            loader.inspect_folder()
        loader.load_new(batch)
        if after_batch:
            after_batch()

    create_raw_tables(warehouse)
    loader.inspect_folder()
    reader = warehouse.spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
    return start_stream(
        warehouse,
        "landing",
        landing.scan_files(reader, folder, feeds),
        process_batch,
        every,
    )


def load_landing(
    warehouse: Warehouse,
    folder: str,
    *,
    feeds: Sequence[Feed] = FEEDS,
    receipts: DataFrame | None = None,
    multiline: bool = False,
) -> None:
    """Load all files added or changed since the last load, then return."""
    start_landing_stream(
        warehouse, folder, feeds=feeds, receipts=receipts, multiline=multiline
    ).awaitTermination()


@dataclass(frozen=True)
class _Loader:
    """Loads landed files. A file's status is recorded only after its rows are stored, so interrupted loads are retried."""

    warehouse: Warehouse
    folder: str
    feeds: Sequence[Feed]
    receipts: DataFrame | None
    multiline: bool

    def inspect_folder(self) -> None:
        """Report hidden files and reload overwritten ones, since the file stream detects neither."""
        spark = self.warehouse.spark
        if hidden_paths := landing.list_hidden_paths(spark, self.folder):
            logging.getLogger(__name__).warning(
                "not loaded until renamed: %s", ", ".join(hidden_paths)
            )
        if hidden_paths or HIDDEN_FILES in self.warehouse:
            self.warehouse.store(
                HIDDEN_FILES,
                spark.tvf.explode(F.lit(hidden_paths).cast("array<string>")).toDF(
                    "path"
                ),
            )
        if LOADED_FILES in self.warehouse:
            loaded_files = keep_first(
                self.warehouse.read(LOADED_FILES), ["file_path"], [F.desc("load")]
            )
            current_files = landing.list_files(spark, self.folder, self.receipts)
            overwritten = current_files.join(
                loaded_files, "file_path", "left_semi"
            ).join(loaded_files, landing.FILE_METADATA_COLUMNS, "left_anti")
            overwritten_names = IdSet(overwritten.select("file_name"))
            if overwritten_names.listed != []:
                self._load_again(
                    IdSet(
                        overwritten_names.narrow(current_files, "file_name").select(
                            "file_path"
                        )
                    ),
                    loaded_files,
                )

    def load_new(self, batch: Batch) -> None:
        def exclude_loaded_files(blocks: DataFrame) -> DataFrame:
            if LOADED_FILES not in self.warehouse:
                return blocks
            return blocks.join(
                self.warehouse.read(LOADED_FILES), "file_path", "left_anti"
            )

        with self._reading(batch.rows, exclude_loaded_files) as (blocks, lines, feeds):
            outputs = self._outputs(lines, feeds)
            self._each(
                outputs,
                lambda name: batch.append_once(
                    self.warehouse.table(name), outputs[name]
                ),
            )
            self._record(
                blocks,
                _compute_file_checksums(lines).withColumn("status", F.lit("new")),
            )

    def _load_again(self, paths: IdSet, loaded_files: DataFrame) -> None:
        scanned = landing.scan_files(self.warehouse.spark.read, self.folder).filter(
            paths.may_hold("file_path")
        )
        with self._reading(
            scanned, lambda blocks: paths.narrow(blocks, "file_path")
        ) as (blocks, lines, feeds):
            previous_checksums = loaded_files.groupBy("file_name").agg(
                F.max_by("digest", "load").alias("earlier")
            )
            status = (
                F.when(F.col("digest") == F.col("earlier"), "unchanged")
                .otherwise("changed")
                .alias("status")
            )
            checksums = _compute_file_checksums(lines).join(
                previous_checksums, "file_name", "left"
            )
            file_statuses = set_aside(
                checksums.select("file_name", "digest", status), "outcomes"
            )
            changed_files = IdSet(
                file_statuses.filter("status = 'changed'").select("file_name")
            )
            outputs = (
                self._outputs(changed_files.narrow(lines, "file_name"), feeds)
                if changed_files.listed != []
                else {}
            )

            def replace_rows(name: str) -> None:
                table = self.warehouse.table(name)
                key = ["file_name"] if name == REJECTED_LINES else LOAD_KEY
                retractions = (
                    table.current()
                    .rows(**{key[0]: changed_files})
                    .withColumn(WEIGHT_COLUMN, F.lit(-1))
                )
                table.append(
                    retractions.unionByName(with_row_weights(outputs[name])), key=key
                )

            self._each(outputs, replace_rows)
            self._record(blocks, file_statuses)

    @contextmanager
    def _reading(
        self, scanned: DataFrame, filter_blocks: Callable[[DataFrame], DataFrame]
    ) -> Iterator[tuple[DataFrame, DataFrame, list[Feed]]]:
        """Yield the file blocks selected by ``filter_blocks``, their numbered lines, and the feeds they belong to."""
        # Caching gives the block list size statistics, so Spark broadcasts it if small and avoids shuffling the lines.
        scanned = landing.with_scan_position(scanned).persist()
        blocks = filter_blocks(landing.file_blocks(scanned, self.receipts)).persist()
        try:
            feed_flags = [
                F.bool_or(landing.matches_feed(feed)).alias(feed.name) for feed in FEEDS
            ]
            avg_lines_per_task = (
                F.sum("lines") / self.warehouse.spark.sparkContext.defaultParallelism
            )
            is_skewed = F.max("lines") > F.greatest(
                2 * avg_lines_per_task, F.lit(SMALL_LOAD_MAX_LINES)
            )
            summary = blocks.agg(*feed_flags, is_skewed.alias("long_file")).first()
            lines = landing.number_lines(
                scanned,
                blocks,
                F.regexp_extract("file_path", "^.*/", 0).alias("folder"),
            )
            yield blocks, lines.hint("rebalance") if summary.long_file else lines, [
                f for f in FEEDS if summary[f.name]
            ]
        finally:
            blocks.unpersist()
            scanned.unpersist()

    def _outputs(self, lines: DataFrame, feeds: Sequence[Feed]) -> dict[str, DataFrame]:
        data_lines = lines.filter(F.col("line_no") > 1)
        data_lines = (
            join_spanning_lines(data_lines) if self.multiline else data_lines
        ).drop("folder")
        rows_by_table = {
            feed.table: landing.parse_feed_rows(data_lines, feed) for feed in feeds
        }
        return rows_by_table | {REJECTED_LINES: landing.unreadable(data_lines)}

    def _each(
        self, outputs: dict[str, DataFrame], write: Callable[[str], None]
    ) -> None:
        map_concurrently(self.warehouse.spark, write, outputs)

    def _record(self, blocks: DataFrame, file_statuses: DataFrame) -> None:
        audit_table = self.warehouse.table(LOADED_FILES)
        latest = audit_table.latest()
        file_metadata = blocks.filter("file_block_start = 0").select(
            "file_name", *landing.FILE_METADATA_COLUMNS
        )
        audit_columns = {
            "load": F.lit(latest.version + 1 if latest else 1),
            "checked_at": timestamp_ntz_literal(self.warehouse.clock()),
        }
        audit_table.append(
            file_statuses.join(file_metadata, "file_name").withColumns(audit_columns)
        )


def _compute_file_checksums(lines: DataFrame) -> DataFrame:
    """Compute a checksum per file that is sensitive to both line content and line order."""
    return lines.groupBy("file_name").agg(
        F.sum(F.xxhash64("line_no", "line").cast("decimal(28,0)")).alias("digest")
    )


def inbox_folder(inbox: str, feed: Feed) -> str:
    """Return the path of the inbox folder that receives a feed's rows."""
    return f"{inbox.rstrip('/')}/{feed.raw_name}"


def read_inbox(spark: SparkSession, inbox: str, feed: Feed) -> DataFrame:
    """Stream a feed's raw rows from the Parquet files that an upstream system writes to ``<inbox>/raw_<feed>``."""
    reader = spark.readStream.schema(feed.schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=BYTES_PER_BATCH
    )
    return reader.option("maxFileAge", landing.MAX_FILE_AGE).parquet(
        inbox_folder(inbox, feed)
    )


def start_inbox_stream(
    warehouse: Warehouse,
    inbox: str,
    *,
    feeds: Sequence[Feed] = FEEDS,
    after_batch: Callable[[], object] | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append the inbox's new rows to the raw tables. ``feeds`` must not change between runs on the same warehouse."""

    def process_batch(batch: Batch) -> None:
        def append_feed(feed: Feed) -> None:
            rows = batch.rows.filter(F.col("feed") == feed.name).select(
                feed.schema.names
            )
            batch.append_once(warehouse.table(feed.table), rows)

        map_concurrently(warehouse.spark, append_feed, feeds)
        if after_batch:
            after_batch()

    create_raw_tables(warehouse)
    streams = [
        read_inbox(warehouse.spark, inbox, feed).withColumn("feed", F.lit(feed.name))
        for feed in feeds
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )
    return start_stream(warehouse, "inbox", combined, process_batch, every)
