"""Refresh the derived tables from the raw tables.

Each table records the input versions it was built from. A refresh skips the table if those are still the latest and
applies incremental changes otherwise. A full build is needed only on the first run or after an input was
replaced. An interrupted refresh can therefore be rerun without any cleanup.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from doseledger import schemas as tables
from doseledger.plans import gold, silver
from doseledger.session import map_concurrently, small_tasks
from doseledger.sources.tables import Change, Snapshot, Warehouse
from doseledger.streaming import gold_changes, silver_changes


@dataclass(frozen=True)
class TableDefinition:
    """A derived table's inputs (``reads``) and its full build and incremental update functions."""

    reads: Sequence[str]
    build: Callable[..., DataFrame]
    update: Callable[..., DataFrame]
    key: Sequence[str] = ()  # key columns that `update` uses to retract rows
    sorted_by: str | None = (
        None  # sort column, used as the lookup key in later refreshes
    )
    adjusts_itself: bool = (
        False  # whether `update` takes the table's current snapshot as its first argument
    )
    is_summary: bool = False  # whether `update` returns all rows instead of changes


_patient_table = partial(TableDefinition, sorted_by="patient_id")
_provider_table = partial(TableDefinition, sorted_by="provider_id")
_deduplicated_table = partial(_patient_table, adjusts_itself=True)
_summary_table = partial(TableDefinition, adjusts_itself=True, is_summary=True)
_RAW_PATIENTS, _RAW_PROVIDERS, _RAW_DOSES = ([feed.table] for feed in tables.FEEDS)
_WITH_PATIENTS = [tables.EVENTS, tables.PATIENTS]
_WITH_TALLIES = [tables.EVENTS, tables.PROVIDER_COUNTS]

# Each stage depends only on earlier stages, so its tables are refreshed concurrently.
STAGES = (
    {
        tables.PATIENTS: _patient_table(
            _RAW_PATIENTS,
            silver.patients,
            silver_changes.patient_changes,
            tables.LOAD_KEY,
        ),
        tables.PROVIDERS: _provider_table(
            _RAW_PROVIDERS,
            silver.providers,
            silver_changes.provider_changes,
            tables.LOAD_KEY,
        ),
        tables.VACCINATIONS: _deduplicated_table(
            _RAW_DOSES,
            silver_changes.all_doses,
            silver_changes.dose_changes,
            silver.DOSE_KEY,
        ),
        tables.CURRENT_PATIENTS: _deduplicated_table(
            _RAW_PATIENTS,
            silver.current_patients,
            silver_changes.current_patient_changes,
            ["patient_id"],
        ),
    },
    {
        tables.EVENTS: _patient_table(
            [tables.VACCINATIONS, tables.PATIENTS, tables.PROVIDERS],
            silver.vaccination_events,
            silver_changes.event_changes,
            silver.EVENT_KEY,
        ),
    },
    {
        tables.PROVIDER_COUNTS: _provider_table(
            [tables.EVENTS], gold_changes.provider_tallies, gold_changes.tally_changes
        ),
        tables.COVERAGE: _summary_table(
            _WITH_PATIENTS, gold.coverage_by_state, gold_changes.coverage_after
        ),
        tables.MILESTONES: _summary_table(
            _WITH_PATIENTS,
            gold.childhood_coverage_milestones,
            gold_changes.milestones_after,
        ),
        tables.QUALITY: _summary_table(
            [tables.PATIENTS, tables.VACCINATIONS],
            gold.data_quality_summary,
            gold_changes.quality_after,
        ),
    },
    {
        tables.TRENDS: _summary_table(
            _WITH_TALLIES, gold_changes.trends, gold_changes.trends_after
        ),
        tables.PERFORMANCE: _provider_table(
            _WITH_TALLIES,
            gold_changes.performance,
            gold_changes.performance_changes,
            gold.PERFORMANCE_KEY,
            adjusts_itself=True,
        ),
    },
)
TABLE_DEFINITIONS = {
    name: definition for stage in STAGES for name, definition in stage.items()
}

_LOG_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "action": pa.string(),
        "state": pa.string(),
        "version": pa.int64(),
        "reflects": pa.map_(pa.string(), pa.int64()),
        "started_at": pa.timestamp("us"),
        "finished_at": pa.timestamp("us"),
        "error": pa.string(),
    }
)


def with_upstream(names: Sequence[str]) -> set[str]:
    """Return the named tables and their transitive dependencies, including raw tables."""
    upstream = [
        with_upstream(TABLE_DEFINITIONS[name].reads)
        for name in names
        if name in TABLE_DEFINITIONS
    ]
    return set(names).union(*upstream)


def get_upstream_feeds(names: Sequence[str]) -> list[tables.Feed]:
    """Return the feeds that the named tables depend on."""
    return [feed for feed in tables.FEEDS if feed.table in with_upstream(names)]


def refresh(
    warehouse: Warehouse,
    names: Sequence[str] = tables.DERIVED_TABLES,
    *,
    full: bool = False,
) -> dict[str, Snapshot]:
    """Refresh the named tables and their dependencies. ``full`` forces a rebuild, required after a definition changes.

    The returned snapshots, including raw tables, all reflect the same raw data even if a load ran concurrently.
    """
    *_, snapshots = refresh_in_stages(warehouse, names, full=full)
    return snapshots


def refresh_in_stages(
    warehouse: Warehouse,
    names: Sequence[str] = tables.DERIVED_TABLES,
    *,
    full: bool = False,
) -> Iterator[dict[str, Snapshot]]:
    """Run a refresh, yielding snapshots after each stage. Closing the iterator stops it and logs the completed work."""
    if unknown := set(names) - set(TABLE_DEFINITIONS):
        raise ValueError(f"not derived tables: {', '.join(sorted(unknown))}")
    required_tables = with_upstream(names)
    snapshots = {
        feed.table: warehouse.table(feed.table).current()
        for feed in get_upstream_feeds(names)
    }
    log_entries = []

    def refresh_and_log(name: str) -> Snapshot:
        entry = {"table_name": name, "state": "FAILED", "started_at": warehouse.clock()}
        try:
            action, snapshot = _refresh_table(warehouse, name, snapshots, full)
            entry.update(
                action=action,
                state="SUCCEEDED",
                version=snapshot.version,
                reflects=snapshot.pointer.inputs,
            )
            return snapshot
        except Exception as error:
            entry["error"] = str(error)
            raise
        finally:
            log_entries.append({**entry, "finished_at": warehouse.clock()})

    try:
        for stage in STAGES:
            stage_tables = [name for name in stage if name in required_tables]
            with small_tasks(warehouse.spark):
                snapshots.update(
                    zip(
                        stage_tables,
                        map_concurrently(
                            warehouse.spark, refresh_and_log, stage_tables
                        ),
                    )
                )
            yield dict(snapshots)
    finally:
        ntz_schema = from_arrow_schema(_LOG_SCHEMA, prefer_timestamp_ntz=True)
        log_df = warehouse.spark.createDataFrame(
            pa.Table.from_pylist(log_entries, _LOG_SCHEMA), ntz_schema
        )
        warehouse.table(tables.REFRESH_LOG).append(log_df.coalesce(1))
        if snapshots.keys() >= set(tables.DERIVED_TABLES):
            warehouse.mark_complete(
                {name: snapshots[name] for name in with_upstream(tables.DERIVED_TABLES)}
            )


def _refresh_table(
    warehouse: Warehouse, name: str, snapshots: dict[str, Snapshot], full: bool
) -> tuple[str, Snapshot]:
    definition = TABLE_DEFINITIONS[name]
    table = warehouse.table(name)
    versions = {
        source: snapshots[source].version for source in with_upstream(definition.reads)
    }
    snapshot = table.latest()
    inputs = [snapshots[source] for source in definition.reads]
    applied_versions = snapshot.pointer.inputs if snapshot and not full else {}
    if applied_versions == versions:
        return "NO_DATA", snapshot
    if any(
        applied_versions.get(source, -1) < snapshots[source].pointer.created
        for source in definition.reads
    ):
        df = definition.build(*[source.rows() for source in inputs])
        size = inputs[0].size()
        return "FULL", table.replace(df, versions, definition.sorted_by, size)
    changes = [
        Change(applied_versions[source], snapshots[source])
        for source in definition.reads
    ]
    df = (
        definition.update(snapshot, *changes)
        if definition.adjusts_itself
        else definition.update(*changes)
    )
    if definition.is_summary:
        return "INCREMENTAL", table.replace(df, versions)
    return "INCREMENTAL", table.apply(snapshot, df, versions, definition.key)
