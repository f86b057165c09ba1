"""Reporting period and scratch warehouse helpers shared by the built-in queries."""

from datetime import date

from pyspark.sql import SparkSession

from doseledger.jobs.deploy import attach_history
from doseledger.session import new_run_folder
from doseledger.sources.archive import RestoredLanding, read_archive
from doseledger.sources.tables import Warehouse

# The reporting year. Models are trained on earlier data; ages and milestones are computed as of year end.
YEAR_START = date(2025, 1, 1)
YEAR_END = date(2025, 12, 31)

# Stream input is delivered in waves, with a stop and restart between them. Landing files are split evenly. Raw
# rows are split to simulate a newly deployed job: a large backlog followed by smaller increments.
WAVES = 3
REPLAY_SHARES = (8, 1, 1)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared folder."""
    return Warehouse(spark, new_run_folder(spark, "warehouse"))


def warehouse_over(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded with the raw tables in ``data_dir``, which are read in place."""
    warehouse = new_warehouse(spark)
    attach_history(warehouse, data_dir)
    return warehouse


def restore_landing(spark: SparkSession, data_dir: str) -> RestoredLanding:
    """Prepare the archived files in ``data_dir`` for replay into a new landing folder."""
    return RestoredLanding.from_lines(
        read_archive(spark, data_dir), new_run_folder(spark, "delivery")
    )
