"""Streaming alerts on incoming dose reports.

Reports can arrive months late and must still be counted, so no watermark can safely expire the state. It is kept in
warehouse tables sorted by id instead of in executor memory, and each micro-batch looks up only its own ids.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from doseledger import targets
from doseledger.functions.parsing import parse_date
from doseledger.functions.weights import multiset_diff
from doseledger.operators.id_set import IdSet
from doseledger.operators.ranking import top_n_per_key
from doseledger.plans import silver
from doseledger.schemas import LOADED_AT
from doseledger.sources.tables import Table, Warehouse
from doseledger.streaming.batches import Batch, start_stream

WEEKLY_REPORTS = "watch.weekly_reports"
LATE_REPORT_ALERTS = "watch.late_report_alerts"
FIRST_SEEN = "watch.first_sightings"
NEWLY_COVERED = "watch.newly_covered"


def watch_late_reports(
    warehouse: Warehouse,
    reports: DataFrame,
    late_after: int = targets.LATE_AFTER_DAYS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain an alert per provider and reporting week with a late report. Duplicates and corrections all count."""
    key_columns = ["provider_id", "week_start"]
    reporting_date = parse_date("reporting_date")
    lags_df = reports.select(
        "provider_id",
        F.trunc(reporting_date, "week").alias("week_start"),
        F.datediff(reporting_date, parse_date("administration_date"))
        .cast("bigint")
        .alias("max_lag_days"),
    ).dropna()
    metrics_df = lags_df.withColumns(
        {
            "reports": F.lit(1),
            "late_reports": (F.col("max_lag_days") > late_after).cast("int"),
        }
    )

    def process_batch(batch: Batch) -> None:
        aggregations = {"reports": "sum", "late_reports": "sum", "max_lag_days": "max"}
        ids = IdSet(batch.rows.select("provider_id"))
        weekly_df = _merge_aggregates(
            warehouse.table(WEEKLY_REPORTS), batch, ids, key_columns, aggregations
        )
        _replace_rows(
            warehouse.table(LATE_REPORT_ALERTS),
            batch,
            ids,
            key_columns,
            lambda _: weekly_df.filter("late_reports > 0"),
        )

    return start_stream(warehouse, "late_reports", metrics_df, process_batch, every)


def watch_newly_covered(
    warehouse: Warehouse,
    reports: DataFrame,
    covered: int = targets.MIN_COVERED_ANTIGENS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Track the load time at which each patient reached ``covered`` distinct antigens."""
    is_valid = (
        silver.has_required_ids()
        & F.isnotnull("antigen")
        & parse_date("administration_date").isNotNull()
    )
    antigens_df = reports.filter(is_valid).select(
        "patient_id", F.trim("antigen").alias("antigen"), LOADED_AT
    )

    def process_batch(batch: Batch) -> None:
        ids = IdSet(batch.rows.select("patient_id"))
        first_seen_df = _merge_aggregates(
            warehouse.table(FIRST_SEEN),
            batch,
            ids,
            ["patient_id", "antigen"],
            {LOADED_AT: "min"},
        )
        covered_df = _covered_patients(first_seen_df, covered)
        _replace_rows(
            warehouse.table(NEWLY_COVERED),
            batch,
            ids,
            ["patient_id"],
            lambda _: covered_df,
        )

    return start_stream(warehouse, "newly_covered", antigens_df, process_batch, every)


def _covered_patients(first_seen_df: DataFrame, covered: int) -> DataFrame:
    earliest_df = top_n_per_key(first_seen_df, ["patient_id"], [LOADED_AT], covered)
    load_times_df = earliest_df.groupBy("patient_id").agg(
        F.min(LOADED_AT).alias("first_seen_at"), F.max(LOADED_AT).alias("covered_at")
    )
    antigen_counts_df = first_seen_df.groupBy("patient_id").agg(
        F.count("*").alias("antigens")
    )
    return load_times_df.join(
        antigen_counts_df.filter(F.col("antigens") >= covered), "patient_id"
    )


def _merge_aggregates(
    table: Table,
    batch: Batch,
    ids: IdSet,
    key_columns: list[str],
    aggregations: dict[str, str],
) -> DataFrame:
    """Upsert the batch into a table of running aggregates and return the updated rows for ``ids``."""
    agg_exprs = [
        F.call_function(function, column).alias(column)
        for column, function in aggregations.items()
    ]

    def merge_batch(existing_df: DataFrame | None) -> DataFrame:
        return (
            (batch.rows if existing_df is None else batch.rows.unionByName(existing_df))
            .groupBy(*key_columns)
            .agg(*agg_exprs)
        )

    _replace_rows(table, batch, ids, key_columns, merge_batch)
    return table.current().rows(**{key_columns[0]: ids})


def _replace_rows(
    table: Table,
    batch: Batch,
    ids: IdSet,
    key_columns: list[str],
    transform: Callable[[DataFrame | None], DataFrame],
) -> None:
    """Replace the rows whose first key column is in ``ids`` with ``transform`` applied to them, once per batch."""
    snapshot = table.latest()
    if snapshot is None:
        table.replace(transform(None), batch.mark, sorted_by=key_columns[0])
    elif not batch.has_reached(table):
        existing_df = snapshot.rows(**{key_columns[0]: ids})
        table.apply(
            snapshot,
            multiset_diff(existing_df, transform(existing_df)),
            batch.mark,
            key_columns,
        )
