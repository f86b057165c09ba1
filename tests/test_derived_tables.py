"""Tests for silver and gold table business rules, using cases small enough to verify by hand."""

from datetime import date

import pytest

from doseledger import Register
from doseledger.plans import gold
from doseledger.sources.tables import drop_internal_columns
from tests.compare import assert_results_equal, collect_rows
from tests.records import ANTIGENS, dose, patient, provider, make_register


def test_indigenous_flag_uses_raw_status(spark):
    statuses = [" Aboriginal", "Both", " ", None]
    register = make_register(
        spark,
        [patient(indigenous_status=status) for status in statuses] + [patient(None)],
    )
    assert collect_rows(register.patients("indigenous_status", "is_indigenous")) == [
        ("Aboriginal", False),
        ("Both", True),
        ("Not Stated", False),
        ("Not Stated", False),
    ]


@pytest.mark.parametrize(
    ("reports", "kept"),
    [
        pytest.param(
            [dose("V1"), dose("V2", load=1)], ["V2"], id="the later load wins"
        ),
        pytest.param(
            [dose("V2"), dose("V10")], ["V10"], id="a tie goes to the smallest text"
        ),
        pytest.param(
            [dose("V1"), dose(None, load=1)],
            ["V1"],
            id="a report without an id replaces nothing",
        ),
        pytest.param(
            [dose("V1"), dose("V2", given="2024-1-5")],
            ["V1"],
            id="dates are compared once read",
        ),
        pytest.param(
            [dose("V1", given="?"), dose("V2", given=None)],
            ["V1"],
            id="unreadable dates are one date",
        ),
        pytest.param(
            [dose("V1"), dose("V2", antigen=" MMR")],
            ["V1", "V2"],
            id="antigens are compared as sent",
        ),
        pytest.param(
            [dose("V1"), dose("V2", dose_number="01")],
            ["V1", "V2"],
            id="numbers are compared as sent",
        ),
    ],
)
def test_dose_deduplication_keeps_expected_reports(spark, reports, kept):
    assert (
        sorted(
            row.vaccination_id
            for row in make_register(spark, doses=reports).doses().collect()
        )
        == kept
    )


@pytest.mark.parametrize(
    "columns",
    [
        ["antigen"],
        ["provider_id"],
        ["_loaded_at"],
        ["reporting_lag_days"],
        ["nip_funded", "patient_id"],
    ],
)
def test_column_pruning_does_not_affect_dose_deduplication(spark, awkward, columns):
    register = Register.from_folder(spark, awkward)
    assert_results_equal(register.doses(*columns), register.doses().select(columns))


@pytest.mark.parametrize(
    "columns", [["full_name"], ["is_indigenous"], ["dob_parse_failed", "_loaded_at"]]
)
def test_column_pruning_does_not_affect_patient_deduplication(spark, awkward, columns):
    register = Register.from_folder(spark, awkward)
    assert_results_equal(
        register.current_patients(*columns), register.current_patients().select(columns)
    )


def test_column_pruning_does_not_affect_provider_deduplication(spark, awkward):
    register = Register.from_folder(spark, awkward)
    assert_results_equal(
        register.current_providers("provider_full_name"),
        register.current_providers().select("provider_full_name"),
    )


def test_pre_join_aggregates_match_event_aggregates(spark, awkward):
    register = Register.from_folder(spark, awkward)
    assert_results_equal(
        register.patient_totals(), gold.patient_totals(register.events())
    )
    assert_results_equal(
        register.performance(),
        drop_internal_columns(gold.provider_performance(register.events())),
    )


def test_duplicate_patient_record_fans_out_events_and_is_double_counted(spark):
    register = make_register(spark, [patient(), patient()], [provider()], [dose()])
    assert register.events().count() == 2
    assert collect_rows(register.coverage()) == [
        ("NSW", False, 2, 4, 0, 0, 0, 0.0, 0.0, 2.0)
    ]


def test_relocated_patient_is_double_counted_in_both_states(spark):
    doses = [dose(antigen=antigen) for antigen in ANTIGENS[:3]]
    coverage = make_register(
        spark, [patient(), patient(state="wa", load=1)], [provider()], doses
    ).coverage()
    assert sorted(collect_rows(coverage)) == [
        (state, False, 2, 6, 0, 2, 0, 100.0, 0.0, 3.0) for state in ("NSW", "WA")
    ]


def test_dose_with_unmatched_provider_is_excluded_from_coverage(spark):
    register = make_register(spark, [patient()], [provider()], [dose(provider_id="d1")])
    assert collect_rows(register.coverage()) == [
        ("NSW", False, 1, 0, 0, 0, 1, 0.0, 100.0, 0.0)
    ]


def test_trends_exclude_doses_before_2021(spark):
    register = make_register(
        spark,
        [patient()],
        [provider()],
        [dose(given="2020-12-31"), dose(given="2021-01-01")],
    )
    assert collect_rows(register.trends()) == [
        (date(2021, 1, 1), "NSW", "MMR", "Y", 1, 1, 1, None)
    ]


def test_report_is_late_after_ten_days_and_average_includes_negative_lags(spark):
    reporting_dates = ["2024-01-15", "2024-01-16", "2024-01-02", None]
    doses = [
        dose(antigen=antigen, reporting_date=day)
        for antigen, day in zip(ANTIGENS, reporting_dates)
    ]
    performance = make_register(
        spark, [patient()], [provider(), provider("D2")], doses
    ).performance()
    assert collect_rows(
        performance.select(
            "provider_id", "late_reports_count", "avg_reporting_lag_days"
        )
    ) == [("D1", 1, 6)]


def test_null_date_is_parse_failure_but_blank_name_is_not_missing(spark):
    quality = make_register(
        spark, [patient(date_of_birth=None, first_name=" "), patient(last_name=None)]
    ).quality()
    assert sorted(collect_rows(quality)) == [
        ("PATIENTS", 2, 1, 1, 2, 50.0),
        ("VACCINATIONS", 0, 0, 0, 0, None),
    ]


def test_milestone_uses_latest_dose_and_thresholds_are_configurable(spark):
    doses = [dose(antigen=antigen, given="2019-09-01") for antigen in ANTIGENS[:3]] + [
        dose(given="2021-03-16")
    ]
    register = make_register(
        spark, [patient(), patient(), patient("P2")], [provider()], doses
    )
    assert collect_rows(register.milestones()) == [
        ("2 Years", "NSW", False, 1, 0, 0.0, 95.0, -95.0)
    ]
    relaxed_milestones = gold.childhood_coverage_milestones(
        register.events(), register.patients(), antigens=3, target=90
    )
    assert collect_rows(relaxed_milestones) == [
        ("2 Years", "NSW", False, 1, 1, 100.0, 90.0, 10.0)
    ]
