"""Monitor the size, health and freshness of warehouse tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.dates import timestamp_ntz_literal
from doseledger.functions.weights import WEIGHT_COLUMN
from doseledger.jobs.refresh import get_upstream_feeds
from doseledger.operators.ranking import keep_first
from doseledger.plans.register import Register
from doseledger.schemas import (
    DERIVED_TABLES,
    FEEDS,
    LOADED_AT,
    LOADED_FILES,
    REFRESH_LOG,
    SOURCE_FILE,
)
from doseledger.sources.landing import matches_feed
from doseledger.sources.tables import Change, Snapshot, Warehouse
from doseledger.targets import TARGET_LAG, TARGET_LAG_LABEL


def row_counts(
    tables: Mapping[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return one row per entry in ``tables``, with its key in ``label_col`` and its row count in ``count_col``."""
    count_dfs = [
        df.agg(F.lit(name).alias(label_col), F.count("*").alias(count_col))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def table_sizes(
    snapshots: Mapping[str, Snapshot], names: Sequence[str] = DERIVED_TABLES
) -> DataFrame:
    """Return each table's name (``dt``, as ``LAYER.NAME``) and row count (``rows``), sorted by name."""
    return row_counts(
        {name.upper(): snapshots[name].rows() for name in names}, "dt", "rows"
    ).orderBy("dt")


def loaded_files(register: Register) -> DataFrame:
    """Return the load time, row count and null id count for each raw table and source file."""
    summary_dfs = [
        register.raw(feed)
        .groupBy(F.lit(feed.raw_name.upper()).alias("table_name"), SOURCE_FILE)
        .agg(
            F.max(LOADED_AT).alias(LOADED_AT),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(feed.fields[0])).alias("null_ids"),
        )
        for feed in FEEDS
    ]
    return reduce(DataFrame.union, summary_dfs)


def get_load_table_versions(warehouse: Warehouse) -> dict[str, int]:
    """Return the current versions of the tables a load writes, to pass to ``file_load_results`` after the next load."""
    snapshots = {
        name: warehouse.table(name).latest()
        for name in (LOADED_FILES, *[feed.table for feed in FEEDS])
    }
    return {
        name: snapshot.version if snapshot else 0
        for name, snapshot in snapshots.items()
    }


def file_load_results(warehouse: Warehouse, since: Mapping[str, int]) -> DataFrame:
    """Return the status and the removed, loaded and current row counts for each file and feed read after ``since``."""
    status_df = warehouse.spark.createDataFrame([], "file_name string, status string")
    if LOADED_FILES in warehouse:
        load_log_df = warehouse.read(LOADED_FILES).filter(
            F.col("load") > since[LOADED_FILES]
        )
        status_df = load_log_df.groupBy("file_name").agg(
            F.max_by("status", "load").alias("status")
        )
    result_dfs = []
    for feed in FEEDS:
        snapshot = warehouse.table(feed.table).current()
        files_df = status_df.filter(matches_feed(feed))
        df = Change(since[feed.table], snapshot).rows.union(
            snapshot.rows().withColumn(WEIGHT_COLUMN, F.lit(0))
        )
        weight_by_metric = {"rows_removed": -1, "rows_loaded": 1, "row_count": 0}
        counts = [
            F.count_if(F.col(WEIGHT_COLUMN) == weight).alias(name)
            for name, weight in weight_by_metric.items()
        ]
        counts_df = files_df.join(
            df.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(*counts),
            "file_name",
            "left",
        )
        result_dfs.append(
            counts_df.select(
                "file_name", F.lit(feed.name).alias("feed"), "status", *weight_by_metric
            ).fillna(0)
        )
    return reduce(DataFrame.union, result_dfs)


def table_status(warehouse: Warehouse) -> DataFrame:
    """Return each derived table's refresh settings, row count and status as of its latest logged refresh."""
    log_df = warehouse.read(REFRESH_LOG)
    latest_refresh_df = keep_first(
        log_df, ["table_name"], [F.desc("started_at")]
    ).select("table_name", "state")
    snapshots = {name: warehouse.table(name).latest() for name in DERIVED_TABLES}
    tables = {
        name: snapshot.rows() if snapshot else warehouse.spark.range(0)
        for name, snapshot in snapshots.items()
    }
    state = F.when(F.col("state") == "SUCCEEDED", "ACTIVE").otherwise(
        F.coalesce("state", F.lit("NEVER_REFRESHED"))
    )
    return (
        row_counts(tables, "table_name", "rows")
        .join(latest_refresh_df, "table_name", "left")
        .select(
            F.upper(F.substring_index("table_name", ".", -1)).alias("name"),
            F.upper(F.substring_index("table_name", ".", 1)).alias("schema_name"),
            F.lit(TARGET_LAG_LABEL).alias("target_lag"),
            F.lit("INCREMENTAL").alias("refresh_mode"),
            state.alias("scheduling_state"),
            "rows",
        )
        .orderBy("schema_name", "name")
    )


def refresh_lag(
    warehouse: Warehouse, now: datetime | None = None, target: timedelta = TARGET_LAG
) -> DataFrame:
    """Return each derived table's lag behind the raw tables at ``now`` (default: the current time).

    Lag is the age of the oldest raw row not yet applied to the table, or 0 if there is no backlog.
    Only the pending rows are read.
    """
    observed_at = timestamp_ntz_literal(now or warehouse.clock())
    tables_by_source_version: dict[tuple[str, int], list[str]] = {}
    for name in DERIVED_TABLES:
        snapshot = warehouse.table(name).latest()
        for feed in get_upstream_feeds([name]):
            applied_version = (
                snapshot.pointer.inputs.get(feed.table, -1) if snapshot else -1
            )
            tables_by_source_version.setdefault(
                (feed.table, applied_version), []
            ).append(name.upper())

    def summarize_backlog(raw_name: str, version: int) -> DataFrame:
        source = warehouse.table(raw_name).current()
        pending_df = (
            Change(version, source).rows
            if version >= source.pointer.created
            else source.rows()
        )
        summary_df = pending_df.agg(
            F.count("*").alias("rows"), F.min(LOADED_AT).alias("oldest")
        )
        return summary_df.withColumn(
            "dt", F.explode(F.lit(tables_by_source_version[raw_name, version]))
        )

    lag = F.greatest((observed_at - F.col("waiting_since")).cast("bigint"), F.lit(0))
    return (
        reduce(
            DataFrame.union,
            [
                summarize_backlog(*source_version)
                for source_version in tables_by_source_version
            ],
        )
        .groupBy("dt")
        .agg(
            F.sum("rows").alias("waiting_rows"), F.min("oldest").alias("waiting_since")
        )
        .select(
            observed_at.alias("observed_at"),
            "*",
            lag.alias("lag_seconds"),
            (lag > target.total_seconds()).alias("breached"),
        )
    )


def lag_history(warehouse: Warehouse, target: timedelta = TARGET_LAG) -> DataFrame:
    """Return the latency from each raw table load to each of its downstream tables.

    Latency runs from the recorded arrival to the logged end of the first refresh that included the load, or to the
    current time if it is still pending. Only table metadata and the refresh log are read.
    """
    arrivals = [
        (name.upper(), feed.table.upper(), version, change.written_at)
        for feed in FEEDS
        for pointer in [warehouse.table(feed.table).current().pointer]
        for version, change in enumerate(pointer.changes, start=pointer.created + 1)
        for name in DERIVED_TABLES
        if feed in get_upstream_feeds([name])
    ]
    events_df = warehouse.spark.createDataFrame(
        arrivals, "dt string, source string, load bigint, arrived_at string"
    )
    timestamp_cols = {"arrived_at": F.col("arrived_at"), "finished_at": F.lit(None)}
    events_df = events_df.withColumns(
        {name: value.cast("timestamp_ntz") for name, value in timestamp_cols.items()}
    )
    if REFRESH_LOG in warehouse:
        log_df = warehouse.read(REFRESH_LOG).select(
            "*", F.explode("reflects").alias("source", "load")
        )
        events_df = events_df.union(
            log_df.selectExpr(
                "upper(table_name)", "upper(source)", "load", "NULL", "finished_at"
            )
        )
    window = Window.partitionBy("dt", "source").orderBy(F.desc("load"))
    loads_df = events_df.withColumn(
        "finished_at", F.min("finished_at").over(window)
    ).dropna(subset="arrived_at")
    end_time = F.coalesce("finished_at", timestamp_ntz_literal(warehouse.clock()))
    lag = (end_time - F.col("arrived_at")).cast("decimal(18,3)").cast("double")
    lag_df = loads_df.withColumns(
        {"lag_seconds": lag, "breached": lag > target.total_seconds()}
    )
    return lag_df.withColumnRenamed("finished_at", "reflected_at").orderBy(
        "arrived_at", "source", "dt"
    )
