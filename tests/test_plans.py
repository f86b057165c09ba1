"""Test the physical plan properties that let jobs scale to large and skewed data."""

import re

import pytest

from doseledger import Register
from doseledger.operators.joins import skew_join
from doseledger.queries import activity, audits, coverage, dashboard, patients
from doseledger.session import truncate_lineage, new_run_folder


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large data, with auto-broadcast disabled and 16 KB AQE partition thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "30")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


@pytest.mark.parametrize(
    "query",
    [
        activity.monthly_distinct_patients,
        audits.dose_validation,
        audits.near_duplicate_doses,
        audits.vaccination_reconciliation,
        coverage.cohort_milestone_coverage,
        dashboard.national_coverage,
        dashboard.overview_kpis,
        dashboard.provider_kpis,
        dashboard.trend_detail,
        patients.doses_by_residence,
    ],
)
def test_reports_avoid_forced_broadcasts_cartesian_products_and_python_udfs(
    large, small_sample, plan_of, query
):
    assert not re.search(
        "Broadcast|CartesianProduct|Python|Pandas", plan_of(query(large, small_sample))
    )


def test_doses_are_partially_deduplicated_before_shuffle(spark, small_sample, plan_of):
    plan = plan_of(Register.from_folder(spark, small_sample).doses())
    assert "row_number(), 1, Partial" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_report_pushes_down_filters_prunes_columns_and_parses_dates_once(
    spark, small_sample, plan_of
):
    plan = plan_of(dashboard.vaccinations_by_state(spark, small_sample))
    assert "PushedFilters: [IsNotNull(vaccination_id), IsNotNull(patient_id)]" in plan
    assert not re.search(
        "reporting_date|administration_site|first_name|practice_name", plan
    )
    assert len(re.findall(r"try_cast\(trim\(administration_date", plan)) == 1


def test_leaderboard_uses_top_k_instead_of_full_sort(spark, small_sample, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        dashboard.provider_leaderboard(spark, small_sample)
    )


@pytest.mark.parametrize("forced", ["true", "false"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    large, plan_of, forced
):
    large.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", forced)
    df = large.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    result_df = (
        skew_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .max("value", "count")
    )
    assert len(result_df.collect()) == 40_001
    assert "skew=true" in plan_of(result_df)


def test_temporary_data_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_run_folder(spark, "any").startswith(checkpoint_dir)
    assert (
        "ReliableCheckpointRDD"
        in truncate_lineage(spark.range(3)).rdd.toDebugString().decode()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
