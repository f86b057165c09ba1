"""Tests that streaming alert queries count each report exactly once, regardless of arrival order."""

from datetime import date

import pytest

from doseledger.schemas import VACCINATION_FEED
from doseledger.sources.tables import Table
from doseledger.streaming import alerts
from doseledger.streaming.batches import Batch
from doseledger.streaming.ingest import inbox_folder, read_inbox
from tests.compare import collect_rows
from tests.records import dose, load_time, make_register


@pytest.fixture
def send(spark, warehouse, tmp_path):
    """Return a helper that writes reports to an inbox and runs a streaming query over all available input."""
    inbox = str(tmp_path / "inbox")

    def write_and_process(start_query, *reports) -> None:
        if reports:
            raw_df = make_register(spark, doses=reports).raw_vaccinations
            raw_df.write.mode("append").parquet(inbox_folder(inbox, VACCINATION_FEED))
        start_query(
            warehouse, read_inbox(spark, inbox, VACCINATION_FEED)
        ).awaitTermination()

    return write_and_process


def test_alert_counts_earlier_reports_and_recovers_from_failure_between_commits(
    warehouse, send, monkeypatch
):
    original_apply = Table.apply

    def fail_on_alerts_table(table, *args):
        if table.path.endswith("late_report_alerts"):
            raise OSError("stopped between the tables")
        return original_apply(table, *args)

    send(alerts.watch_late_reports, dose(reporting_date="2024-01-15"))
    assert warehouse.read(alerts.LATE_REPORT_ALERTS).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped between the tables"
    ):
        patch.setattr(Table, "apply", fail_on_alerts_table)
        send(alerts.watch_late_reports, dose(reporting_date="2024-01-21"))
    send(alerts.watch_late_reports)
    assert collect_rows(warehouse.read(alerts.LATE_REPORT_ALERTS)) == [
        ("D1", date(2024, 1, 15), 2, 1, 16)
    ]


def test_late_arriving_load_backdates_coverage(warehouse, send):
    send(
        alerts.watch_newly_covered,
        dose(load=1),
        dose(load=2, antigen="Hib"),
        dose(load=5, antigen="Polio"),
    )
    assert collect_rows(warehouse.read(alerts.NEWLY_COVERED)) == [
        ("P1", load_time(1), load_time(5), 3)
    ]
    send(
        alerts.watch_newly_covered,
        dose(load=0, antigen=" MMR"),
        dose(load=3, antigen=""),
    )
    assert collect_rows(warehouse.read(alerts.NEWLY_COVERED)) == [
        ("P1", load_time(0), load_time(3), 4)
    ]


def test_stream_with_lost_checkpoint_is_rejected(spark, warehouse):
    table = warehouse.table("bronze.things")
    df = spark.range(1)
    Batch("landing", 3, df).append_once(table, df)
    with pytest.raises(RuntimeError, match="checkpoint"):
        Batch("landing", 0, df).append_once(table, df)
