"""Ingestion queries: load landing files into the raw tables and report on rejected data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger.jobs.monitor import loaded_files, row_counts
from doseledger.plans.register import Register
from doseledger.queries.workspace import (
    WAVES,
    new_warehouse,
    restore_landing,
    warehouse_over,
)
from doseledger.schemas import (
    FEEDS,
    PATIENT_FEED,
    PROVIDER_FEED,
    REJECTED_LINES,
    VACCINATION_FEED,
    Feed,
)
from doseledger.session import new_run_folder
from doseledger.sources import landing
from doseledger.sources.archive import read_archive
from doseledger.sources.exports import export_feed, read_export
from doseledger.streaming.ingest import load_landing


def _load_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = new_warehouse(spark)
    delivery = restore_landing(spark, data_dir).land_all()
    load_landing(warehouse, delivery.folder, feeds=[feed], receipts=delivery.receipts)
    return warehouse.read(feed.table)


def _raw_counts(register: Register, count_column: str) -> DataFrame:
    return row_counts(
        {feed.raw_name.upper(): register.raw(feed) for feed in FEEDS},
        "table_name",
        count_column,
    )


def bronze_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the patient landing files as is into an empty raw table, skipping malformed lines."""
    return _load_feed(spark, data_dir, PATIENT_FEED)


def bronze_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the provider landing files as is into an empty raw table, skipping malformed lines."""
    return _load_feed(spark, data_dir, PROVIDER_FEED)


def bronze_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dose landing files as is into an empty raw table, skipping malformed lines."""
    return _load_feed(spark, data_dir, VACCINATION_FEED)


def bronze_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landing files to the existing raw tables and return each table's row count before and after."""
    warehouse = warehouse_over(spark, data_dir)
    delivery = restore_landing(spark, data_dir).land_all()
    counts_before = _raw_counts(Register.from_warehouse(warehouse), "rows_before")
    load_landing(warehouse, delivery.folder, receipts=delivery.receipts)
    counts_after = _raw_counts(Register.from_warehouse(warehouse), "row_count")
    rows_loaded = (F.col("row_count") - F.col("rows_before")).alias("rows_loaded")
    return counts_before.join(counts_after, "table_name").select(
        "table_name", "rows_before", rows_loaded, "row_count"
    )


def multiline_record_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files with multiline quoted fields enabled and return each loaded record's fields."""
    warehouse = new_warehouse(spark)
    delivery = restore_landing(spark, data_dir).land_all()
    load_landing(warehouse, delivery.folder, receipts=delivery.receipts, multiline=True)

    def read_records(feed: Feed) -> DataFrame:
        record_columns = [
            F.lit(feed.raw_name.upper()).alias("table_name"),
            F.array(*feed.fields).alias("fields"),
        ]
        return (
            warehouse.read(feed.table).select(*record_columns, "*").drop(*feed.fields)
        )

    return reduce(DataFrame.union, map(read_records, FEEDS))


def bronze_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table, for reconciliation against the senders' totals."""
    return _raw_counts(Register.from_folder(spark, data_dir), "row_count")


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files in batches as they arrive, then summarize what each added to the raw tables."""
    warehouse = new_warehouse(spark)
    delivery = restore_landing(spark, data_dir)
    for _ in delivery.land_in_waves(WAVES):
        load_landing(warehouse, delivery.folder, receipts=delivery.receipts)
    return loaded_files(Register.from_warehouse(warehouse))


def load_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's feed and its counts of loaded, rejected, padded and truncated records."""
    return landing.file_report(read_archive(spark, data_dir))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with malformed quoting verbatim, so that they can be repaired and resent."""
    return new_warehouse(spark).store(
        REJECTED_LINES, landing.rejected_lines(read_archive(spark, data_dir))
    )


def csv_feed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the patient feed as compressed CSV and read it back. Lossless except that empty strings become null."""
    export_dir = new_run_folder(spark, "export")
    export_feed(
        Register.from_folder(spark, data_dir).raw_patients, PATIENT_FEED, export_dir
    )
    return read_export(spark, PATIENT_FEED, export_dir)
