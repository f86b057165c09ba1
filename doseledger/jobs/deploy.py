"""Initialize a warehouse and keep it up to date as new data arrives."""

import time
from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from doseledger.functions.weights import WEIGHT_COLUMN
from doseledger.jobs.refresh import get_upstream_feeds, refresh
from doseledger.operators.partitioning import spread
from doseledger.plans.register import Register, raw_path
from doseledger.schemas import DERIVED_TABLES, FEEDS, Feed
from doseledger.session import map_concurrently
from doseledger.sources.landing import scan_files
from doseledger.sources.tables import Snapshot, Warehouse
from doseledger.streaming.ingest import (
    create_raw_tables,
    load_landing,
    start_inbox_stream,
    start_landing_stream,
)
from doseledger.targets import TARGET_LAG, TARGET_LAG_LABEL


def attach_history(warehouse: Warehouse, history_dir: str) -> None:
    """Initialize the raw tables from the warehouse or ``raw_<feed>.parquet`` data in ``history_dir``.

    The source files are read in place and must not be moved or deleted. Only tables with retracted rows are copied.
    """
    source = Warehouse(warehouse.spark, history_dir)
    for feed in FEEDS:
        snapshot, table = source.table(feed.table).latest(), warehouse.table(feed.table)
        if snapshot is None:
            table.create(
                feed.schema, [source.files.absolute(raw_path(history_dir, feed))]
            )
        elif any(change.withdraws for change in snapshot.pointer.changes):
            table.replace(snapshot.rows())
        else:
            insert_dirs = [
                f"{snapshot.table.path}/{change.name}/{WEIGHT_COLUMN}=1"
                for change in snapshot.pointer.changes
            ]
            data_dirs = filter(
                source.files.exists, [*snapshot.full_folders(), *insert_dirs]
            )
            table.create(
                feed.schema, [source.files.absolute(path) for path in data_dirs]
            )


def import_history(warehouse: Warehouse, register: Register) -> None:
    """Append raw rows from an external system to the warehouse's raw tables."""

    def append_feed(feed: Feed) -> None:
        warehouse.table(feed.table).append(spread(register.raw(feed)))

    map_concurrently(warehouse.spark, append_feed, FEEDS)


def deploy(
    warehouse: Warehouse,
    landing_dir: str,
    receipts: DataFrame | None = None,
    *,
    multiline: bool = False,
) -> dict[str, Snapshot]:
    """Build all twelve tables from CSV files. Nothing is written unless every feed has a file. Safe to rerun."""
    missing = [
        feed.name
        for feed in FEEDS
        if not scan_files(warehouse.spark.read, landing_dir, [feed]).inputFiles()
    ]
    if missing:
        raise FileNotFoundError(f"{landing_dir} has no file for: {', '.join(missing)}")
    load_landing(warehouse, landing_dir, receipts=receipts, multiline=multiline)
    return refresh(warehouse)


def start_pipeline_stream(
    warehouse: Warehouse,
    landing_dir: str,
    *,
    receipts: DataFrame | None = None,
    multiline: bool = False,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Ingest landing files into the raw tables and refresh all nine derived tables.

    Without ``every``, process the available files and return the terminated query. With it, the query keeps running.
    In both modes, the refresh also picks up existing raw rows. A running query detects an overwritten file only
    when a new file arrives; use ``poll_landing`` if source systems reuse file names.
    """

    def refresh_if_stale() -> None:
        if not warehouse.is_up_to_date():
            refresh(warehouse)

    start = partial(
        start_landing_stream,
        receipts=receipts,
        multiline=multiline,
        after_batch=refresh_if_stale,
        every=every,
    )
    if every is None:
        query = start(warehouse, landing_dir)
        query.awaitTermination()
        refresh_if_stale()
        return query
    _validate_interval(every)
    create_raw_tables(warehouse)
    refresh_if_stale()
    return start(warehouse, landing_dir)


def poll_landing(
    warehouse: Warehouse, landing_dir: str, every: timedelta, *, multiline: bool = False
) -> Iterator[None]:
    """Process new and overwritten files at a fixed interval indefinitely, yielding after each poll."""
    _validate_interval(every)
    while True:
        next_poll_at = time.monotonic() + every.total_seconds()
        start_pipeline_stream(warehouse, landing_dir, multiline=multiline)
        yield
        time.sleep(max(next_poll_at - time.monotonic(), 0))


def _validate_interval(every: timedelta) -> None:
    if every > TARGET_LAG:
        raise ValueError(
            f"an interval of {every} cannot meet the target lag of {TARGET_LAG_LABEL}"
        )


def follow_inbox(
    warehouse: Warehouse,
    inbox_dir: str,
    names: Sequence[str] = DERIVED_TABLES,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Stream raw rows from ``inbox_dir`` and refresh the named tables after each micro-batch."""
    return start_inbox_stream(
        warehouse,
        inbox_dir,
        feeds=get_upstream_feeds(names),
        after_batch=lambda: refresh(warehouse, names),
        every=every,
    )
