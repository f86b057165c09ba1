"""Sketch estimates stay within their error bounds, and models outperform their baselines on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from doseledger import Register
from doseledger import Register
from doseledger.cli import get_builtin_queries
from doseledger.models import forecast, late_reports, linkage, nowcast
from doseledger.plans import sketches
from doseledger.queries import activity, predictions
from doseledger.queries.definitions import list_defined_queries
from doseledger.queries.workspace import YEAR_START
from doseledger.session import map_concurrently
from tests.compare import assert_results_equal, run_reference_query, collect_rows
from tests.records import patient, make_register


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_approx_reach_is_within_five_percent_at_every_aggregation_level(
    spark, medium_sample
):
    groups = defaultdict(list)
    for event in run_reference_query("vaccination_events", medium_sample).to_pylist():
        month = event["administration_date"].replace(day=1)
        groups["state_month", month, event["patient_state"]].append(event)
        for level, period_start in (
            ("month", month),
            ("year", month.replace(month=1)),
            ("all", None),
        ):
            groups[level, period_start, None].append(event)
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(activity.approx_patient_reach(spark, medium_sample))
    }
    assert estimates.keys() == groups.keys()
    for key, (dose_count, *approx_counts) in estimates.items():
        exact_counts = [
            len({event[column] for event in groups[key]})
            for column in ("patient_id", "provider_id")
        ]
        assert dose_count == len(groups[key])
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows = 200_000
    df = spark.range(num_rows, numPartitions=5).selectExpr(
        "CASE WHEN id % 500 = 0 THEN '' WHEN id % 1100 = 1 THEN 'rare' WHEN id % 3 = 0 THEN 'hub'"
        " WHEN id % 7 > 0 THEN string(id) END AS mixed",
        "string(NULL) AS unfilled",
    )
    exact = Counter(df.toArrow()["mixed"].to_pylist())
    actual = {
        (name, value): count
        for name, value, count in collect_rows(
            sketches.estimate_frequent_values(df, df.columns)
        )
    }
    assert actual == pytest.approx(
        {("mixed", value): exact[value] for value in ("", "hub")}, abs=num_rows / 1000
    )


def test_late_report_model_is_accurate_without_target_leakage(spark, medium_sample):
    scored_df = predictions.late_report_risk(spark, medium_sample)
    scored_pdf = scored_df.toArrow().to_pandas()
    doses_pdf = (
        run_reference_query("silver_vaccinations", medium_sample)
        .to_pandas()
        .dropna(subset="reporting_lag_days")
    )
    assert len(scored_pdf) == (doses_pdf.administration_date >= YEAR_START).sum()
    assert area_under_curve(scored_pdf.late_probability, scored_pdf.is_late) >= 0.75
    assert scored_pdf.late_probability.mean() == pytest.approx(
        scored_pdf.is_late.mean(), abs=0.05
    )

    register = Register.from_folder(spark, medium_sample)
    extra_lag = F.when(
        F.col("administration_date") >= F.lit(YEAR_START), 100
    ).otherwise(0)
    delayed_df = register.doses().withColumn(
        "reporting_lag_days", F.col("reporting_lag_days") + extra_lag
    )
    rescored_df = late_reports.late_report_risk(
        delayed_df, register.current_providers(), YEAR_START
    )
    assert_results_equal(rescored_df.drop("is_late"), scored_df.drop("is_late"))


def test_forecast_outperforms_prior_year_average_without_data_leakage(
    spark, medium_sample
):
    result = predictions.monthly_dose_forecast(spark, medium_sample).toArrow()
    trends = run_reference_query("monthly_vaccination_trends", medium_sample)
    actual_doses, baseline = Counter(), Counter()
    for month, state, antigen, _, doses, *_ in collect_rows(trends):
        actual_doses[state, antigen, month] += doses
        if month < YEAR_START and None not in (state, antigen):
            baseline[state, antigen] += doses / 12 * (month.year == YEAR_START.year - 1)
    rows = collect_rows(result)
    expected_keys = [
        (*series, YEAR_START.replace(month=month))
        for series in baseline
        for month in range(1, 13)
    ]
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, actual_doses[key]) for key in expected_keys
    )
    assert sum(abs(row[4] - row[3]) for row in rows) <= 0.9 * sum(
        abs(baseline[row[:2]] - row[3]) for row in rows
    )

    train_df = spark.createDataFrame(trends).where(F.col("month") < F.lit(YEAR_START))
    point_in_time_df = forecast.monthly_dose_forecast(train_df, YEAR_START)
    assert_results_equal(
        point_in_time_df.drop("actual_doses"), result.drop_columns("actual_doses")
    )


def test_nowcast_outperforms_known_dose_counts_without_data_leakage(
    spark, medium_sample
):
    result = predictions.monthly_dose_nowcast(spark, medium_sample).toArrow()
    nowcast_pdf = result.to_pandas()
    errors = (
        nowcast_pdf[["known_doses", "estimated_doses"]]
        .sub(nowcast_pdf.eventual_doses, axis=0)
        .abs()
        .sum()
    )
    assert errors.estimated_doses <= errors.known_doses / 2
    totals = (
        run_reference_query("reporting_delay_triangle", medium_sample)
        .to_pandas()
        .groupby("month")
        .doses.sum()
    )
    assert nowcast_pdf.month.max() == date(2024, 12, 1) and len(nowcast_pdf) > 60
    assert nowcast_pdf.eventual_doses.tolist() == totals[nowcast_pdf.month].tolist()

    snapshot = Register.from_folder(spark, medium_sample).loaded_before(
        datetime(2025, 1, 1)
    )
    point_in_time_df = nowcast.monthly_dose_nowcast(
        snapshot.raw_vaccinations, YEAR_START
    )
    assert_results_equal(
        point_in_time_df.drop("eventual_doses"), result.drop_columns("eventual_doses")
    )
    assert point_in_time_df.where("known_doses != eventual_doses").isEmpty()


def test_segments_are_compact_and_assign_providers_to_nearest_centroid(
    spark, medium_sample
):
    segments_pdf = (
        predictions.provider_segments(spark, medium_sample).toArrow().to_pandas()
    )
    features = segments_pdf[["log_doses", "late_share", "nip_funded_pct"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(segments_pdf.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        len(segments_pdf)
        == run_reference_query("provider_performance", medium_sample).num_rows
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        <= (scaled_features**2).sum().sum() / 2
    )


def test_linkage_matches_duplicate_patients_but_not_relatives(spark):
    # Generate a synthetic population of couples. Every third person has the same placeholder Medicare number.
    rng = random.Random(4)

    def random_word() -> str:
        return "".join(rng.choices("abcdefghiklmnoprstuv", k=7))

    first_names = [random_word() for _ in range(80)]
    last_names = [random_word() for _ in range(200)]
    patients = []
    for household_id in range(900):
        household = {
            "last_name": rng.choice(last_names),
            "postcode": str(2000 + household_id % 40),
            "address_line1": random_word(),
        }
        for first_name in rng.sample(first_names, 2):
            birth_date = date(1960, 1, 1) + timedelta(days=rng.randrange(20_000))
            card_number = (
                "0000"
                if len(patients) % 3 == 0
                else f"{household_id}-{rng.randrange(2)}"
            )
            individual = {
                "first_name": first_name,
                "date_of_birth": str(birth_date),
                "medicare_number": card_number,
            }
            patients.append(patient(f"A{len(patients)}", **household, **individual))
    perturbations = [
        lambda record: {"first_name": record["first_name"][:-1]},
        lambda record: {"medicare_number": random_word()},
        lambda record: {"postcode": "6000", "address_line1": random_word()},
    ]
    duplicates = [
        record
        | rng.choice(perturbations)(record)
        | {"patient_id": f"B{record['patient_id']}"}
        for record in rng.sample(patients, 150)
    ]
    frequent_mover_records = [
        patients[1] | {"address_line1": random_word()} for _ in range(40)
    ] + [patients[1] | {"patient_id": "C1"}]
    all_records = [
        *patients,
        *duplicates,
        *frequent_mover_records,
        patients[0] | {"patient_id": "C0"},
    ]
    model = linkage.fit_linkage(make_register(spark, all_records).patients())
    common_card_pair, rare_card_pair = sorted(
        model.scored_pairs()
        .where("patient_id_b = replace(patient_id_a, 'A', 'C')")
        .collect()
    )
    assert (
        rare_card_pair.card == common_card_pair.card == "same"
        and rare_card_pair.match_weight > common_card_pair.match_weight + 5
    )
    predicted_matches = set(
        collect_rows(
            model.scored_pairs()
            .where("is_match")
            .select("patient_id_a", "patient_id_b")
        )
    )
    true_matches = {
        (record["patient_id"][1:], record["patient_id"]) for record in duplicates
    }
    assert len(predicted_matches & true_matches) >= 0.95 * max(
        len(predicted_matches), len(true_matches)
    )
    weights = {
        (row.comparison, row.outcome): row.weight for row in model.weights().collect()
    }
    assert all(
        weights[name, "same"] > 0 > weights[name, "different"]
        for name in linkage.COMPARISON_LEVELS
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_queries_without_reference_definition_handle_edge_case_tables(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    queries = [
        query
        for name, query in get_builtin_queries().items()
        if name not in list_defined_queries()
    ]
    upper_bounds = {"forecast_doses": 10_000, "segment": 4}
    upper_bounds |= dict.fromkeys(
        ["late_probability", "lapse_probability", "match_probability"], 1
    )
    for result in map_concurrently(
        spark, lambda query: query(spark, data_dir).toArrow(), queries
    ):
        for column in upper_bounds.keys() & result.column_names:
            assert (
                result[column].to_pandas().between(0, upper_bounds[column]).all()
            ), column
