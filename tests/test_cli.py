"""End-to-end tests for the warehouse CLI."""

import os

import pytest

from doseledger.cli import main
from tests.compare import collect_rows
from tests.records import (
    dose,
    write_landing_file,
    write_landing_feeds,
    patient,
    provider,
)


def test_end_to_end_from_landing_files_to_query_results(
    spark, warehouse, landing, tmp_path, capsys
):
    def run_cli(command: str, *args, exit_code: int = 0) -> str:
        assert main([command, warehouse.root, *map(str, args)]) == exit_code
        return capsys.readouterr().out.replace(" ", "")

    write_landing_feeds(landing, "first", [patient()], [provider()], [dose(), dose()])
    assert "|SILVER.VACCINATION_EVENTS|1|" in run_cli("deploy", landing)
    assert "|COVERAGE_BY_STATE|GOLD|1hour|INCREMENTAL|ACTIVE|1|" in run_cli("status")
    assert "|NSW|1|" in run_cli(
        "sql", "SELECT state, total_patients FROM gold_coverage_by_state"
    )
    assert "true" not in run_cli("lag")

    write_landing_feeds(landing, "second", [patient("P2")])
    os.utime(landing / "patients_second.csv", (0, 0))
    assert "|patients_second.csv|patients|1|1|0|" in run_cli(
        "load", landing, "--dry-run"
    )
    assert "|bronze.raw_patients|2|" in run_cli("load", landing)
    assert "|SILVER.PATIENTS|2|" in run_cli("refresh", "--table", "silver.patients")
    assert "true" in run_cli("lag", exit_code=1)
    run_cli("follow", landing)
    assert "|GOLD.COVERAGE_BY_STATE|1|1|0|0|true|" in run_cli("verify")
    assert "true" not in run_cli("lag", "--history")
    assert "|NSW|1|2|0|0.0|0.0|-95.0|NSW|NSW|" in run_cli(
        "report", "coverage_page", "--state", "NSW", "--state", "WA"
    )
    assert "|All|0.0|-95.0|NULL|" in run_cli(
        "report", "national_coverage", "--state", "WA"
    )
    assert "|coverage_detail|0|" in run_cli("publish", "--state", "WA")

    run_cli("query", "overview_kpis", "--output", tmp_path / "kpis")
    assert collect_rows(spark.read.parquet(str(tmp_path / "kpis"))) == [(2, 1, 1, 2, 1)]
    assert "|SILVER.PATIENTS|1|" in run_cli("rollback", "1970-01-01")
    write_landing_file(landing, "_patients.csv", "header\nP3\n")
    assert "_patients.csv" in run_cli("load", landing, exit_code=1)


def test_unknown_query_exits_and_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        main(["query", "anywhere", "no_such_query"])
    assert "coverage_by_state" in capsys.readouterr().err
