"""Test that derived tables match their reference queries after every load, interruption and restart."""

from collections import Counter
from dataclasses import dataclass, replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from doseledger import Warehouse, schemas
from doseledger.jobs import deploy, monitor
from doseledger.jobs.publish import ANTIGEN_MATRIX, publish_dashboard
from doseledger.jobs.refresh import TABLE_DEFINITIONS, refresh
from doseledger.queries import dashboard
from doseledger.queries.dashboard import SELECTED_STATES, SELECTED_STATUS
from doseledger.queries.workspace import warehouse_over
from doseledger.session import map_concurrently
from doseledger.sources.tables import Change
from tests.compare import assert_results_equal, run_reference_query, collect_rows
from tests.records import (
    ANTIGENS,
    dose,
    write_landing_feeds,
    load_time,
    patient,
    provider,
    make_register,
    write_tables,
)

DEFINITIONS = {name: name.partition(".")[2] for name in schemas.DERIVED_TABLES} | {
    name: name.replace(".", "_")
    for name in (schemas.PATIENTS, schemas.PROVIDERS, schemas.VACCINATIONS)
}


@dataclass
class RefreshHarness:
    """Append rows to a warehouse and track them so its tables can be checked against the reference queries."""

    warehouse: Warehouse
    folder: Path
    rows: list[list[dict]]

    def load(self, patients=(), providers=(), doses=()) -> None:
        deploy.import_history(
            self.warehouse,
            make_register(self.warehouse.spark, patients, providers, doses),
        )
        for loaded_rows, new_rows in zip(self.rows, (patients, providers, doses)):
            loaded_rows.extend(new_rows)

    def assert_reflected(self, table_names=schemas.DERIVED_TABLES) -> None:
        data_dir = write_tables(self.folder, *self.rows)

        def assert_matches_reference(name: str) -> None:
            assert_results_equal(
                self.warehouse.read(name),
                run_reference_query(DEFINITIONS[name], data_dir),
            )

        map_concurrently(self.warehouse.spark, assert_matches_reference, table_names)


@pytest.fixture
def deliveries(warehouse, tmp_path) -> RefreshHarness:
    return RefreshHarness(warehouse, tmp_path, [[], [], []])


def versions(warehouse: Warehouse) -> dict[str, int]:
    return {
        name: warehouse.table(name).current().version for name in schemas.DERIVED_TABLES
    }


def test_corrections_and_late_arriving_records_propagate_to_all_tables(
    warehouse, deliveries
):
    only_dose_for_provider = dose(antigen="Hib", provider_id="D2", given="2021-02-01")
    only_dose_in_month = dose(antigen="Polio", given="2024-06-01")
    early_arriving_dose = dose(patient_id="P2", provider_id="D3")
    deliveries.load(
        [patient()],
        [provider(), provider("D2")],
        [dose(), only_dose_for_provider, only_dose_in_month, early_arriving_dose],
    )
    refresh(warehouse)
    assert warehouse.read(schemas.COVERAGE).first().patients_3plus_antigens == 1
    assert warehouse.read(schemas.MILESTONES).first().milestone == "5 Years"

    reassigned_dose = only_dose_for_provider | {
        "provider_id": "D1",
        "_loaded_at": load_time(1),
    }
    orphaned_dose = only_dose_in_month | {
        "provider_id": "nobody",
        "_loaded_at": load_time(1),
    }
    deliveries.load(
        [patient("P2", state="WA")],
        [],
        [reassigned_dose, orphaned_dose, dose("V0", load=-1, nip_funded="N")],
    )
    refresh(warehouse)
    deliveries.assert_reflected()
    assert collect_rows(warehouse.read(schemas.PERFORMANCE).select("provider_id")) == [
        ("D1",)
    ]
    assert collect_rows(warehouse.read(schemas.MILESTONES).select("milestone")) == [
        ("2 Years",)
    ]

    renamed_provider = provider(practice_name="Renamed", load=2)
    deliveries.load(
        [patient(state="NT", load=2)],
        [provider("D3"), renamed_provider],
        [dose(), dose(given="2001-01-01")],
    )
    refresh(warehouse)
    deliveries.assert_reflected()
    assert warehouse.read(schemas.EVENTS).filter("patient_id = 'P2'").count() == 1

    versions_before = versions(warehouse)
    refresh(warehouse)
    assert versions(warehouse) == versions_before
    action_counts = Counter(
        row.action for row in warehouse.read(schemas.REFRESH_LOG).collect()
    )
    assert action_counts == {"FULL": 10, "INCREMENTAL": 20, "NO_DATA": 10}


def test_failed_refresh_is_reported_and_next_refresh_recovers(
    warehouse, deliveries, monkeypatch
):
    def fail_update(*changes):
        raise OSError("the disk is full")

    deliveries.load([patient()], [provider()], [dose()])
    refresh(warehouse)
    deliveries.load(
        [patient("P2", load=1)],
        [],
        [dose(antigen=antigen, load=1) for antigen in ANTIGENS],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(
            TABLE_DEFINITIONS,
            schemas.EVENTS,
            replace(TABLE_DEFINITIONS[schemas.EVENTS], update=fail_update),
        )
        refresh(warehouse)

    deliveries.assert_reflected([schemas.PATIENTS, schemas.VACCINATIONS])
    status = {
        row.name: (row.scheduling_state, row.rows)
        for row in monitor.table_status(warehouse).collect()
    }
    assert (status["VACCINATIONS"], status["VACCINATION_EVENTS"]) == (
        ("ACTIVE", 6),
        ("FAILED", 1),
    )
    for elapsed, breached in (
        (timedelta(hours=1), False),
        (timedelta(minutes=61), True),
    ):
        lags = monitor.refresh_lag(warehouse, load_time(1) + elapsed).collect()
        stale_tables = {
            row.dt: (row.waiting_rows, row.lag_seconds, row.breached)
            for row in lags
            if row.waiting_rows
        }
        assert stale_tables == {
            name.upper(): (7, elapsed.seconds, breached)
            for name in schemas.DERIVED_TABLES[3:]
        }

    deliveries.load(
        [],
        [provider("D2")],
        [dose(antigen=name, load=2, provider_id="D2") for name in ANTIGENS[:2]],
    )
    refresh(warehouse)
    deliveries.assert_reflected()
    assert warehouse.is_up_to_date()


def test_stale_table_catches_up_across_multiple_upstream_changes(warehouse, deliveries):
    deliveries.load(
        [patient()], [provider(), provider("D2")], [dose(), dose(antigen="Hib")]
    )
    refresh(warehouse)
    for load_number, provider_id in ((1, "D2"), (2, "nobody")):
        deliveries.load(
            [patient(load=load_number)],
            [],
            [dose(load=load_number, provider_id=provider_id)],
        )
        refresh(warehouse, [schemas.EVENTS])
    refresh(warehouse)
    deliveries.assert_reflected()


def test_reapplying_load_writes_no_rows(warehouse, deliveries):
    table_names = [schemas.CURRENT_PATIENTS, schemas.VACCINATIONS]
    for _ in range(2):
        deliveries.load([patient(), patient(state="WA")], [], [dose(), dose("V2")])
        snapshots = refresh(warehouse, table_names)
    assert [
        (snapshots[name].read().count(), Change(0, snapshots[name]).rows.count())
        for name in table_names
    ] == [(1, 0), (1, 0)]


def test_queries_reuse_up_to_date_tables_and_do_not_copy_raw_data(
    spark, warehouse, deliveries
):
    deliveries.load([patient()], [provider()], [dose()])
    refresh(warehouse)
    input_files = dashboard.national_coverage(spark, warehouse.root).inputFiles()
    assert input_files and all(
        "/gold/coverage_by_state/" in file for file in input_files
    )
    deliveries.load([patient("P2")])
    assert (
        dashboard.coverage_state_summary(spark, warehouse.root).first().total_patients
        == 2
    )
    attached_df = warehouse_over(spark, warehouse.root).read(schemas.PATIENT_FEED.table)
    assert attached_df.count() == 2 and all(
        warehouse.root in file for file in attached_df.inputFiles()
    )


def test_deploy_writes_nothing_when_feed_file_is_missing(warehouse, landing):
    write_landing_feeds(landing, "first", [patient()], [], [dose()])
    with pytest.raises(FileNotFoundError, match="providers"):
        deploy.deploy(warehouse, str(landing))
    assert not Path(warehouse.root).exists()


def test_pipeline_stream_ingests_new_files(warehouse, landing):
    with pytest.raises(ValueError, match="target lag"):
        deploy.start_pipeline_stream(warehouse, str(landing), every=timedelta(hours=2))
    stream = deploy.start_pipeline_stream(
        warehouse, str(landing), every=timedelta(milliseconds=200)
    )
    try:
        write_landing_feeds(landing.parent, "first", [patient()])
        (landing.parent / "patients_first.csv").rename(landing / "patients_first.csv")
        # Wait twice: the first call may return after a directory listing that started before the file arrived.
        stream.processAllAvailable()
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_rows(
        warehouse.read(schemas.COVERAGE).select("state", "patients_no_vaccination")
    ) == [("NSW", 1)]


def test_polling_propagates_overwritten_file_to_all_tables(
    warehouse, landing, tmp_path
):
    polls = deploy.poll_landing(warehouse, str(landing), timedelta(0))
    initial_feeds = (
        [patient(), patient("P2")],
        [provider()],
        [dose(), dose(patient_id="P2"), dose(antigen="Hib")],
    )
    updated_feeds = (
        [patient(), patient("P3", state="WA")],
        [provider()],
        [dose(patient_id=f"P{n}") for n in (1, 2, 3)],
    )
    for feeds in (initial_feeds, updated_feeds):
        write_landing_feeds(landing, "always", *feeds)
        next(polls)
    loaded_feeds = [
        warehouse.read(feed.table).toArrow().to_pylist() for feed in schemas.FEEDS
    ]
    assert sorted(row["patient_id"] for row in loaded_feeds[0] + loaded_feeds[2]) == [
        "P1",
        "P1",
        "P2",
        "P3",
        "P3",
    ]
    RefreshHarness(warehouse, tmp_path, loaded_feeds).assert_reflected()


def test_published_reports_ignore_in_progress_refresh(spark, warehouse, awkward):
    deploy.attach_history(warehouse, awkward)
    with pytest.raises(FileNotFoundError, match="never"):
        publish_dashboard(warehouse)
    refresh(warehouse)
    deploy.import_history(
        warehouse, make_register(spark, [patient("new")], [], [dose(patient_id="new")])
    )
    refresh(warehouse, [schemas.PATIENTS])
    reports = [
        row.report
        for row in publish_dashboard(
            warehouse, SELECTED_STATES, SELECTED_STATUS
        ).collect()
    ]

    def assert_matches_reference(report: str) -> None:
        assert_results_equal(
            warehouse.read(f"dashboard.{report}"), run_reference_query(report, awkward)
        )

    assert len(map_concurrently(spark, assert_matches_reference, reports)) == 18
    assert {"month", "MMR", "Polio", "blank"} <= set(
        warehouse.read(ANTIGEN_MATRIX).columns
    )


def test_only_late_refreshes_breach_target_lag(spark, tmp_path):
    now = load_time(0)
    warehouse = Warehouse(spark, str(tmp_path), clock=lambda: now)
    for minutes in (60, 61):
        deploy.import_history(warehouse, make_register(spark, [patient()]))
        now += timedelta(minutes=minutes)
        refresh(warehouse, [schemas.PATIENTS])
    lags_df = monitor.lag_history(warehouse).select(
        "dt", "load", "lag_seconds", "breached", "reflected_at"
    )
    assert [
        row[1:4] for row in collect_rows(lags_df.filter("dt = 'SILVER.PATIENTS'"))
    ] == [(1, 3600, False), (2, 3660, True)]
    assert collect_rows(lags_df.filter("dt = 'SILVER.PROVIDERS'"))[0][2:] == (
        7260,
        True,
        None,
    )
