"""Property-based tests for invariants that must hold across results for any input."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from doseledger.plans import audits, dashboard
from doseledger.session import map_concurrently
from tests.compare import assert_results_equal
from tests.records import generate_edge_case_rows, make_register

SEEDS = st.integers(min_value=0, max_value=10**6)


@settings(max_examples=3)
@given(SEEDS)
def test_deduplication_is_invariant_to_row_order_and_repeated_rows(spark, seed):
    feeds = generate_edge_case_rows(seed, doses=300)
    original = make_register(spark, *feeds)
    shuffled_with_duplicates = make_register(
        spark, *[random.Random(seed).sample(2 * feed, 2 * len(feed)) for feed in feeds]
    )
    assert_results_equal(shuffled_with_duplicates.doses(), original.doses())
    assert_results_equal(
        shuffled_with_duplicates.current_patients(), original.current_patients()
    )


@settings(max_examples=2)
@given(SEEDS)
def test_raw_row_and_event_counts_reconcile(spark, seed):
    patients, providers, doses = generate_edge_case_rows(seed, doses=300)
    register = make_register(spark, patients, providers, doses)
    result_dfs = [
        register.events(),
        audits.vaccination_reconciliation(register).drop("_loaded_at"),
        dashboard.vaccinations_by_state(register.weighted_events("patient_state")),
        dashboard.vaccinations_by_age_group(
            register.weighted_events("patient_dob", "administration_date")
        ),
        register.performance(),
        register.coverage(),
    ]
    events, reconciliation, by_state, by_age, performance, coverage = map_concurrently(
        spark, lambda df: df.toArrow().to_pandas(), result_dfs
    )
    assert (
        reconciliation.drop(columns=["raw_rows", "event_rows"]).sum().sum()
        == reconciliation.raw_rows.sum()
        == len(doses)
    )
    totals = [
        reconciliation.event_rows,
        by_state.vaccinations,
        by_age.vaccinations,
        performance.total_doses_administered,
    ]
    assert [total.sum() for total in totals] == [len(events)] * 4
    assert coverage.eval("patients_5plus_antigens <= patients_3plus_antigens").all()
    assert coverage.eval(
        "patients_3plus_antigens + patients_no_vaccination <= total_patients"
    ).all()
