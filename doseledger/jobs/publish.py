"""Publish the dashboard datasets from a consistent set of table snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doseledger.jobs.monitor import row_counts
from doseledger.jobs.serve import DATA_SETS, ReportRequest
from doseledger.operators.pivot import pivot_in_chunks
from doseledger.session import map_concurrently
from doseledger.sources.tables import Warehouse

ANTIGEN_MATRIX = "dashboard.antigen_matrix"


def publish_antigen_matrix(warehouse: Warehouse, doses_df: DataFrame) -> None:
    """Pivot and store ``doses_df`` as a month-by-antigen table. Antigens beyond 1,000 go into numbered tables."""
    for chunk_number, matrix_df in enumerate(
        pivot_in_chunks(doses_df, "month", "antigen", "doses"), start=1
    ):
        warehouse.store(
            ANTIGEN_MATRIX + f"_{chunk_number}" * (chunk_number > 1),
            matrix_df.orderBy("month"),
        )


def publish_dashboard(
    warehouse: Warehouse, states: Sequence[str] | None = None, status: str = "All"
) -> DataFrame:
    """Overwrite each ``dashboard.<report>`` table from the last complete refresh. Return ``report`` and ``row_count``.

    ``states`` and ``status`` filter the coverage detail report. Each dataset records its source table versions,
    so consumers can check whether two datasets belong to the same publication.
    """
    snapshots = warehouse.complete_state()
    if not snapshots:
        raise FileNotFoundError(
            f"the tables in {warehouse.root} have never all been refreshed"
        )
    versions = {name: snapshot.version for name, snapshot in snapshots.items()}

    def publish_report(report: str) -> DataFrame:
        filters = (states, status) if report == "coverage_detail" else ()
        report_df = DATA_SETS[report](
            ReportRequest(lambda table: snapshots[table].read(), *filters)
        )
        published_df = (
            warehouse.table(f"dashboard.{report}").replace(report_df, versions).read()
        )
        if report == "antigen_trend_pivot":
            publish_antigen_matrix(warehouse, published_df)
        return published_df

    published_dfs = map_concurrently(warehouse.spark, publish_report, DATA_SETS)
    return row_counts(dict(zip(DATA_SETS, published_dfs)), "report", "row_count")
