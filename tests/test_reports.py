"""Tests for dashboard metrics and analyses, using small inputs with hand-computed results."""

from datetime import date, timedelta
from itertools import groupby, pairwise

import pytest

from doseledger import Register
from doseledger.plans import (
    audits,
    coverage,
    dashboard,
    feedback,
    histories,
    identity,
    recall,
)
from tests.compare import run_reference_query, collect_rows
from tests.records import (
    dose,
    make_dataframe,
    load_time,
    patient,
    provider,
    make_register,
)

COVERAGE_SCHEMA = "state string, is_indigenous boolean, total_patients long, patients_3plus_antigens long, coverage_rate_pct double"


def test_coverage_dashboard_rounds_half_to_even_and_handles_empty_selection(spark):
    coverage_df = make_dataframe(
        spark,
        COVERAGE_SCHEMA,
        [("NT", False, 800, 1, 0.13), ("WA", False, 200, 199, 99.5)],
    )
    assert sorted(
        collect_rows(
            dashboard.national_coverage(dashboard.coverage_state_summary(coverage_df))
        )
    ) == [
        ("All", 20.0, -75.0, "WA", 99.5, "NT", 0.12),
        ("Indigenous only", 0.0, -95.0, None, None, None, None),
        ("Non-indigenous only", 20.0, -75.0, "WA", 99.5, "NT", 0.12),
    ]
    assert dashboard.coverage_detail(coverage_df, states=[]).isEmpty()
    with pytest.raises(ValueError, match="status must be"):
        dashboard.coverage_detail(coverage_df, status="Everyone")


def test_monthly_metrics_weight_trend_groups_equally(spark):
    short_lag_doses = [
        dose(dose_number=str(i), reporting_date="2024-01-06") for i in range(3)
    ]
    long_lag_dose = dose(antigen="Polio", reporting_date="2024-01-10")
    trends_df = make_register(
        spark, [patient()], [provider()], [*short_lag_doses, long_lag_dose]
    ).trends()
    assert collect_rows(dashboard.monthly_reporting_lag(trends_df)) == [
        (date(2024, 1, 1), 3.0)
    ]
    assert collect_rows(dashboard.monthly_unique_patients(trends_df)) == [
        (date(2024, 1, 1), 2)
    ]


def test_provider_kpis_include_only_leaderboard_providers(spark):
    provider_ids = [f"D{i:03}" for i in range(501)]
    doses = [
        dose(provider_id=pid, dose_number=pid, reporting_date="2024-02-05")
        for pid in provider_ids
    ]
    performance_df = make_register(
        spark, [patient()], [provider(pid) for pid in provider_ids], doses
    ).performance()
    assert collect_rows(
        dashboard.provider_kpis(dashboard.provider_leaderboard(performance_df))
    ) == [(500, 31.0, 500)]


def test_reconciliation_assigns_each_report_exactly_one_outcome(spark):
    doses = [
        dose(None),
        dose(),
        dose(),
        dose(given="?"),
        dose(patient_id="P9"),
        dose(antigen="Hib", provider_id=None),
    ]
    outcomes_df = audits.vaccination_reconciliation(
        make_register(spark, [patient(), patient()], [provider()], doses)
    )
    assert collect_rows(outcomes_df) == [(load_time(0), 6, 1, 1, 1, 1, 1, 1, 2)]


def test_id_repair_requires_unique_match(spark):
    doses = [dose(patient_id=pid, provider_id="d1") for pid in (" p1", "P2 ", "P9")]
    register = make_register(
        spark, [patient(), patient(), patient("P2"), patient("p2")], [provider()], doses
    )
    assert sorted(collect_rows(feedback.id_repairs(register))) == [
        ("patient", " p1", "P1", 1),
        ("provider", "d1", "D1", 3),
    ]


def test_source_date_format_change_raises_one_alert(spark):
    failures_per_load = [2, 3, 30, 2]
    patients = [
        patient(load=load, date_of_birth="15/03/2019" if i < failures else "2019-03-15")
        for load, failures in enumerate(failures_per_load)
        for i in range(100)
    ]
    register = make_register(spark, patients)
    alerts_df = (
        feedback.load_quality(register)
        .filter("is_alert")
        .drop("table_name", "is_alert")
    )
    assert collect_rows(alerts_df) == [
        ("date_of_birth", load_time(2).date(), 100, 30, 30.0, 2.5)
    ]
    formats_df = feedback.unreadable_date_formats(register)
    assert collect_rows(formats_df) == [
        ("date_of_birth", "99/99/9999", 37, load_time(0), load_time(3))
    ]


def test_age_adjustment_reveals_equity_gap_masked_by_younger_population(spark):
    strata = [
        ("Child", True, 90, 72),
        ("Child", False, 10, 9),
        ("Adult", True, 10, 1),
        ("Adult", False, 90, 18),
    ]
    schema = "state string, age_group string, is_indigenous boolean, total_patients long, covered long"
    gaps_df = coverage.equity_gap(
        make_dataframe(spark, schema, [("NT", *stratum) for stratum in strata])
    )
    assert collect_rows(gaps_df) == [("NT", 100, 100, 73.0, 27.0, 46.0, -10.0)]


def test_coverage_growth_fills_missing_months_with_mistyped_year(spark):
    dose_dates = {"P1": "0224-12-31", "P2": "0225-02-01"}
    doses = [
        dose(patient_id=pid, given=day, antigen=antigen)
        for pid, day in dose_dates.items()
        for antigen in "ABC"
    ]
    register = make_register(
        spark, [patient(pid) for pid in dose_dates], [provider()], doses
    )
    growth_df = coverage.coverage_growth(
        register.current_patients(), register.events()
    ).select("month", "coverage_pct")
    assert sorted(collect_rows(growth_df)) == [
        (date(224, 12, 1), 50.0),
        (date(225, 1, 1), 50.0),
        (date(225, 2, 1), 100.0),
    ]


def test_near_duplicate_run_ends_after_four_day_gap(spark):
    doses = [dose(given=f"2024-01-{day}") for day in (1, 4, 7, 11, 20)] + [
        dose(given="2024-01-20", antigen="mmr")
    ]
    runs_df = audits.near_duplicate_doses(make_register(spark, doses=doses)).select(
        "first_date", "last_date", "doses"
    )
    assert sorted(collect_rows(runs_df)) == [
        (date(2024, 1, 1), date(2024, 1, 7), 3),
        (date(2024, 1, 20), date(2024, 1, 20), 2),
    ]


def test_returning_to_previous_address_starts_new_period(spark):
    patients = [
        patient(state=state, load=load)
        for load, state in enumerate(["NSW", " nsw", None, "NSW"])
    ]
    periods_df = histories.address_history(make_register(spark, patients).raw_patients)
    assert collect_rows(
        periods_df.orderBy("valid_from").select("valid_from", "valid_to", "state")
    ) == [
        (load_time(0), load_time(2), "NSW"),
        (load_time(2), load_time(3), None),
        (load_time(3), None, "NSW"),
    ]


def test_identity_clusters_link_transitively_by_medicare_number_and_address(spark):
    patients = [
        patient("P3", medicare_number="1", postcode="2000"),
        patient("P2", medicare_number=" 1 ", postcode="6000"),
        patient("P1", medicare_number="2", postcode="6000", first_name="ADA"),
        patient("P4", medicare_number="1", postcode="2000", first_name="Twin"),
        *[patient(pid, medicare_number="", postcode="") for pid in ("P5", "P6")],
    ]
    clusters_df = identity.identity_clusters(
        make_register(spark, patients).patients()
    ).orderBy("patient_id")
    assert [row.person_id for row in clusters_df.collect()] == [
        "P1",
        "P1",
        "P1",
        "P4",
        "P5",
        "P6",
    ]


def test_recall_list_includes_unknown_patients_and_uses_latest_contact(spark):
    patients = [patient(phone="old"), patient(phone="new", load=1)]
    doses = [
        dose(batch_number="l1"),
        dose(batch_number="L1", patient_id="P9", given="?"),
    ]
    register = make_register(spark, patients, doses=doses)
    recipients_df = recall.recall_list(register.doses(), register.current_patients())
    assert sorted(
        collect_rows(recipients_df.select("batch_number", "patient_id", "phone"))
    ) == [
        ("L1", "P1", "new"),
        ("L1", "P9", None),
    ]


def test_history_pages_contain_full_history_in_date_order(spark, awkward):
    register = Register.from_folder(spark, awkward)
    pages = sorted(
        collect_rows(
            histories.dose_history_pages(
                register.current_patients(), register.doses(), page_size=10
            )
        )
    )
    expected = {
        row[0]: row[-1]
        for row in collect_rows(run_reference_query("patient_dose_history", awkward))
        if row[-1]
    }
    pages_by_patient = {
        patient_id: list(group)
        for patient_id, group in groupby(pages, key=lambda page: page[0])
    }
    assert pages_by_patient.keys() == expected.keys()
    for patient_id, patient_pages in pages_by_patient.items():
        _, page_numbers, sizes, entries = zip(*patient_pages)
        assert page_numbers == tuple(range(1, len(patient_pages) + 1))
        assert sizes == tuple(map(len, entries))
        assert sorted(sum(entries, ()), key=str) == sorted(
            expected[patient_id], key=str
        )
        assert all(
            earlier[-1][0] <= later[0][0] for earlier, later in pairwise(entries)
        )


def test_history_page_size_is_bounded_with_skewed_dates(spark):
    same_day_doses = [dose(dose_number=str(i)) for i in range(2000)]
    other_doses = [
        dose(given=str(date(2020, 1, 1) + timedelta(days=i))) for i in range(500)
    ]
    register = make_register(spark, [patient()], doses=same_day_doses + other_doses)
    sizes = [
        page.doses
        for page in histories.dose_history_pages(
            register.patients(), register.doses(), 100
        ).collect()
    ]
    assert sum(sizes) == 2500
    assert max(sizes) < 250
