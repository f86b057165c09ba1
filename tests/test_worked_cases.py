"""Boundary tests for the queries' business rules, with hand-computed results. All personal data is synthetic."""

from collections import Counter
from datetime import date

import pytest

from doseledger.cli import get_builtin_queries
from doseledger.schemas import VACCINATION_FEED
from tests.compare import collect_rows
from tests.records import (
    ANTIGENS,
    csv_text,
    dose,
    load_time,
    patient,
    provider,
    write_tables,
)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query and checks selected columns. Inputs default to one patient and one provider."""

    def check(
        name: str,
        columns: str,
        expected: list[tuple],
        patients=(patient(),),
        providers=(provider(),),
        **inputs,
    ):
        result_df = get_builtin_queries()[name](
            spark, write_tables(tmp_path, patients, providers, **inputs)
        )
        assert Counter(collect_rows(result_df.select(columns.split()))) == Counter(
            expected
        )

    return check


def antigens(patient_id: str, count: int, **fields) -> list[dict]:
    return [
        dose(patient_id=patient_id, antigen=antigen, **fields)
        for antigen in ANTIGENS[:count]
    ]


def delivered(feed, rows: list[dict], load: int) -> list[dict]:
    lines = enumerate(csv_text(feed, rows).splitlines(), start=1)
    return [
        {
            "file_name": feed.name,
            "line_no": i,
            "line": line,
            "landed_at": load_time(load),
        }
        for i, line in lines
    ]


def test_dose_on_birth_date_and_vial_reuse_for_same_patient_are_valid(check):
    doses = [
        dose(
            "born",
            given="2019-03-15",
            reporting_date="2019-03-15",
            vial_serial_number="own",
        ),
        dose(
            "early",
            given="2019-03-14",
            reporting_date="2019-03-13",
            vial_serial_number="own",
        ),
        dose("zero", dose_number="0", vial_serial_number="shared "),
        dose(
            "other",
            patient_id="unknown",
            given="1900-01-01",
            vial_serial_number="shared",
        ),
    ]
    violations = [
        ("given_before_birth", "early"),
        ("reported_before_given", "early"),
        ("bad_dose_number", "zero"),
    ]
    reused_serials = [("serial_reused", "zero"), ("serial_reused", "other")]
    check(
        "dose_validation",
        "rule vaccination_id",
        violations + reused_serials,
        doses=doses,
    )


def test_duplicate_audit_flags_null_provider_and_ignores_funding_flag_formatting(check):
    doses = [
        dose("V1"),
        dose("V3", load=1, nip_funded=" y"),
        dose("V2", load=1, provider_id=None),
    ]
    doses.append(dose(antigen=" MMR"))
    columns = "versions loads kept_vaccination_id provider_differs funding_differs"
    check("duplicate_audit", columns, [(3, 2, "V2", True, False)], doses=doses)


def test_duplicate_patient_and_provider_ids_multiply_join_fanout(check):
    expected = [("patient", "P1", 3, 1, 6, 4), ("provider", "D1", 2, 2, 6, 3)]
    patients = [patient(), patient(state="nsw "), patient(state=None)]
    providers = [provider(), provider(state="WA")]
    check("repeated_dimension_ids", "*", expected, patients, providers, doses=[dose()])


def test_unmatched_vaccinations_report_all_reasons(check):
    doses = [
        dose(),
        dose("all", given="2024-02-30", patient_id="P1 ", provider_id=None),
    ]
    doses.append(dose("case", antigen="Hib", provider_id="d1"))
    expected = [("all", True, True, True), ("case", False, False, True)]
    check(
        "unmatched_vaccinations",
        "vaccination_id bad_date unknown_patient unknown_provider",
        expected,
        doses=doses,
    )


def test_column_profile_treats_tabs_as_data_and_measures_length_in_characters(
    spark, tmp_path
):
    providers = [
        provider(phone=phone)
        for phone in (None, "", "  ", "\t", " 1", "1", "1", "😀😀😀")
    ]
    profile_df = get_builtin_queries()["raw_column_profile"](
        spark, write_tables(tmp_path, providers=providers)
    )
    phone_stats = sorted(
        collect_rows(profile_df.filter("column_name = 'phone'").drop("column_name"))
    )
    assert phone_stats == [
        ("raw_patients", 0, 0, 0, 0, 0, None),
        ("raw_providers", 8, 1, 2, 1, 6, 3),
    ]


def test_same_day_dose_does_not_continue_series_and_median_is_interpolated(check):
    second_dose_dates = {"P1": "2024-01-15", "P2": "2024-01-20", "P3": "2024-01-05"}
    doses = [dose(patient_id=pid) for pid in second_dose_dates]
    doses += [
        dose(patient_id=pid, dose_number="2", given=day)
        for pid, day in second_dose_dates.items()
    ]
    expected = [("MMR", 1, 3, 2, 33.33, 12.5), ("MMR", 2, 3, 0, 100, None)]
    check(
        "dose_series_dropout",
        "*",
        expected,
        [patient(pid) for pid in second_dose_dates],
        doses=doses,
    )


def test_dose_on_address_change_date_counts_for_new_state(check):
    doses = [dose(given=day) for day in ("2020-01-01", "2025-01-03", "2025-01-04")]
    expected = [(2020, "NSW", 1, 1, 1), (2025, "NSW", 1, 1, 1), (2025, "WA", 1, 1, 0)]
    check(
        "doses_by_residence",
        "*",
        expected,
        [patient(), patient(state="WA", load=1)],
        doses=doses,
    )


def test_linked_ids_count_as_one_covered_person_in_latest_state(check):
    patients = [
        patient(medicare_number="7"),
        patient("P2", 1, medicare_number=" 7", state="WA"),
        patient("P3"),
    ]
    doses = [
        *antigens("P1", 2),
        dose(patient_id="P2", antigen="mmr"),
        *antigens("P3", 3),
    ]
    check(
        "linked_person_coverage",
        "*",
        [("WA", 1, 2, 1, 1, 100), ("NSW", 1, 1, 1, 0, 100)],
        patients,
        doses=doses,
    )


def test_birth_after_reporting_date_has_unknown_age_and_subtotals_add_up(check):
    patients = [
        patient(date_of_birth="2025-12-31"),
        patient("P2", date_of_birth="2026-01-01"),
    ]
    age_bands = [("Infant (<1yr)", 1, 1, 100), ("Unknown", 1, 0, 0), (None, 2, 1, 50)]
    expected = [
        (state, flag, *band)
        for state in ("NSW", None)
        for flag in (False, None)
        for band in age_bands
    ]
    columns = "state is_indigenous age_group total_patients covered coverage_pct"
    check("coverage_by_state_age", columns, expected, patients, doses=antigens("P1", 3))


def test_milestone_cutoff_for_leap_day_birth_is_february_28(check):
    patients = [patient(pid, date_of_birth="2024-02-29") for pid in ("P1", "P2", "P3")]
    doses = [
        *antigens("P1", 4, given="2025-02-28"),
        *antigens("P2", 4, given="2025-03-01"),
    ]
    check(
        "cohort_milestone_coverage",
        "*",
        [("1 Year", 2024, "NSW", 3, 1, 33.33, -61.67)],
        patients,
        doses=doses,
    )


def test_shortfall_is_zero_at_95_percent_and_ties_share_rank(check):
    patients = [patient(f"P{i}", postcode="2000") for i in range(20)]
    patients += [patient("A", postcode="0800"), patient("B", postcode="800")]
    doses = [record for i in range(19) for record in antigens(f"P{i}", 3)]
    expected = [("2000", 95, 0, 3), ("0800", 0, 1, 1), ("800", 0, 1, 1)]
    check(
        "postcode_coverage_gaps",
        "postcode coverage_pct shortfall rank_in_state",
        expected,
        patients,
        doses=doses,
    )


def test_last_provider_tie_is_broken_by_lowest_id(check):
    doses = [
        dose(provider_id="D2"),
        dose(antigen=None),
        dose(given="2020-01-01", antigen=""),
        *antigens("P3", 3),
    ]
    expected = [("P1", 2, date(2024, 1, 5), "D1"), ("P2", 0, None, None)]
    columns = "patient_id antigens_received last_vaccination_date last_provider_id"
    patients = [patient(), patient("P2"), patient("P3")]
    providers = [provider(), provider("D2")]
    check(
        "undervaccinated_patients", columns, expected, patients, providers, doses=doses
    )


def test_earlier_snapshot_excludes_providers_and_patients_loaded_later(check):
    expected = [
        ("NSW", False, 1, 1, 0, 1, 0, 100, 100),
        ("WA", False, 0, 1, 0, 0, None, 0, None),
    ]
    patients = [patient(), patient("P2", load=1, state="WA")]
    check(
        "coverage_snapshot_diff",
        "*",
        expected,
        patients,
        [provider(load=1)],
        doses=antigens("P1", 3),
    )


def test_trailing_year_window_spans_current_and_previous_eleven_months(check):
    doses = [
        dose(given="2023-01-31"),
        *[dose(patient_id="P2", given=day) for day in ("2023-12-01", "2024-01-01")],
    ]
    expected = [("NSW", date(2023, 1, 1), 1, 1, 1), ("NSW", date(2023, 12, 1), 1, 2, 1)]
    expected.append(("NSW", date(2024, 1, 1), 1, 1, 0))
    check(
        "monthly_distinct_patients",
        "*",
        expected,
        [patient(), patient("P2")],
        doses=doses,
    )


def test_reporting_delay_uses_first_load_and_can_be_negative(check):
    doses = [dose(given="2024-11-30"), dose(given="2024-11-30", load=2)]
    doses += [dose(given=day, load=1) for day in ("2024-11-01", "2024-11-02")]
    expected = [(date(2024, 11, 1), -1, 1, 1, 33.33), (date(2024, 11, 1), 2, 2, 3, 100)]
    check("reporting_delay_triangle", "*", expected, doses=doses)


def test_lag_percentiles_are_discrete_and_include_negative_lags(check):
    reporting_dates = [
        "2024-01-02",
        "2024-01-03",
        "2024-01-04",
        "2024-01-15",
        "2024-02-04",
        None,
    ]
    doses = [
        dose(antigen=antigen, reporting_date=day)
        for antigen, day in zip(ANTIGENS, reporting_dates)
    ]
    check("approx_lag_percentiles", "*", [("Gp", "NSW", 5, -1, 30, 30)], doses=doses)


def test_equal_volumes_share_rank_and_ten_day_lag_is_not_late(check):
    doses = [
        *antigens("P1", 2, reporting_date="2024-01-15"),
        dose(provider_id="D3", dose_number="3"),
    ]
    doses += antigens(
        "P1", 2, provider_id="D2", dose_number="2", reporting_date="2024-01-16"
    )
    expected = [
        ("D1", 3, 1, 40, 0, 40),
        ("D2", 3, 1, 40, 100, 40),
        ("D3", 3, 3, 20, 0, 40),
    ]
    columns = "provider_id peers volume_rank dose_share_pct late_pct peer_late_pct"
    providers = [provider(pid, state=None) for pid in ("D1", "D2", "D3")]
    check("provider_peer_ranking", columns, expected, providers=providers, doses=doses)


def test_top_vaccines_breaks_ties_by_code_point_with_nulls_last(check):
    doses = [dose(antigen=antigen) for antigen in [None, "a", *"ABCDEFGHIZ"]] + [
        dose(antigen="Z", dose_number="2")
    ]
    check(
        "top_vaccines",
        "antigen doses",
        [("Z", 2), *[(antigen, 1) for antigen in "ABCDEFGHI"]],
        doses=doses,
    )


@pytest.mark.parametrize(
    ("name", "figure"),
    [("doses_by_provider_type", 4), ("funded_rate_by_provider_type", 66.665)],
)
def test_provider_type_metrics_ignore_case_and_average_rounded_rates(
    check, name, figure
):
    providers = [
        provider(),
        provider("D2", provider_type=" gp"),
        provider("D3", provider_type=None),
    ]
    doses = antigens("P1", 2, nip_funded="N") + [
        dose(dose_number=f"1{n}", provider_id=f"D{n}") for n in (1, 2, 3)
    ]
    check(name, "*", [("Gp", figure)], providers=providers, doses=doses)
