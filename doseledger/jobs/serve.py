"""Serve individual dashboard reports from stored tables, with optional state and Indigenous status filters."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from doseledger import schemas as tables
from doseledger.plans import dashboard
from doseledger.sources.tables import Warehouse

_ROW_COUNT_TABLES = (
    tables.PATIENTS,
    tables.PROVIDERS,
    tables.VACCINATIONS,
    tables.VACCINATION_FEED.table,
)


@dataclass(frozen=True)
class ReportRequest:
    """A function to ``read`` tables by name, plus the coverage page filters. Omit ``states`` to include all states."""

    read: Callable[[str], DataFrame]
    states: Sequence[str] | None = None
    status: str = "All"

    def state_summary(self) -> DataFrame:
        return dashboard.coverage_state_summary(self.read(tables.COVERAGE), self.states)

    def leaderboard(self) -> DataFrame:
        return dashboard.provider_leaderboard(self.read(tables.PERFORMANCE))


def _table_report(
    table: str, build_report: Callable[[DataFrame], DataFrame]
) -> Callable[[ReportRequest], DataFrame]:
    return lambda request: build_report(request.read(table))


def _filtered_coverage_report(
    build_report: Callable[..., DataFrame],
) -> Callable[[ReportRequest], DataFrame]:
    return lambda request: build_report(
        request.read(tables.COVERAGE), request.states, request.status
    )


# Datasets for the five dashboard pages. The state ranking and national coverage include rows for every status.
DATA_SETS: dict[str, Callable[[ReportRequest], DataFrame]] = {
    "antigen_trend_pivot": _table_report(tables.TRENDS, dashboard.antigen_cells),
    "overview_kpis": lambda request: dashboard.overview_kpis(
        *map(request.read, _ROW_COUNT_TABLES)
    ),
    "vaccinations_by_state": _table_report(
        tables.EVENTS, dashboard.vaccinations_by_state
    ),
    "vaccinations_by_age_group": _table_report(
        tables.EVENTS, dashboard.vaccinations_by_age_group
    ),
    "top_vaccines": _table_report(tables.EVENTS, dashboard.top_vaccines),
    "coverage_state_choices": _table_report(tables.COVERAGE, dashboard.state_choices),
    "coverage_detail": _filtered_coverage_report(dashboard.coverage_detail),
    "coverage_state_summary": ReportRequest.state_summary,
    "national_coverage": lambda request: dashboard.national_coverage(
        request.state_summary()
    ),
    "trend_detail": _table_report(tables.TRENDS, dashboard.trend_detail),
    "monthly_doses": _table_report(tables.TRENDS, dashboard.monthly_doses),
    "monthly_unique_patients": _table_report(
        tables.TRENDS, dashboard.monthly_unique_patients
    ),
    "monthly_reporting_lag": _table_report(
        tables.TRENDS, dashboard.monthly_reporting_lag
    ),
    "provider_leaderboard": ReportRequest.leaderboard,
    "provider_kpis": lambda request: dashboard.provider_kpis(request.leaderboard()),
    "doses_by_provider_type": lambda request: dashboard.doses_by_provider_type(
        request.leaderboard()
    ),
    "funded_rate_by_provider_type": lambda request: dashboard.funded_rate_by_provider_type(
        request.leaderboard()
    ),
    "quality_kpis": _table_report(tables.QUALITY, dashboard.quality_kpis),
}
REPORTS = DATA_SETS | {
    "coverage_page": _filtered_coverage_report(dashboard.coverage_page)
}


def serve_report(
    warehouse: Warehouse,
    name: str,
    states: Sequence[str] | None = None,
    status: str = "All",
) -> DataFrame:
    """Build one of ``REPORTS`` from the last complete refresh, falling back to the currently stored tables."""
    snapshots = warehouse.complete_state()
    return REPORTS[name](
        ReportRequest(
            lambda table: snapshots.get(table, warehouse.table(table)).read(),
            states,
            status,
        )
    )
