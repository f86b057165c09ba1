"""The five gold-layer aggregate tables.

Each is built in two steps, aggregating counts and then deriving rates, because an incremental refresh adjusts the
stored counts and recomputes the rates. Events may be unweighted or have a ``copies`` weight column.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger import targets
from doseledger.functions.dates import milestone_on, month_start
from doseledger.functions.ratios import percentage, point_difference, ratio
from doseledger.functions.weights import (
    WEIGHT_COLUMN,
    weighted_count,
    weighted_sum,
    with_row_weights,
)
from doseledger.operators.joins import skew_join

COVERAGE_KEY = ("state", "is_indigenous")
TREND_KEY = ("month", "state", "antigen", "nip_funded")
PERFORMANCE_KEY = ("provider_id", "practice_name", "provider_type", "state")
QUALITY_KEY = ("source_table",)
MILESTONE_KEY = ("milestone", "state", "is_indigenous")

# Dose columns required by the trend and provider performance metrics.
DOSE_FACT_COLUMNS = (
    "patient_id",
    "provider_id",
    "antigen",
    "administration_date",
    "reporting_lag_days",
    "nip_funded",
)


def alias_metrics(metrics: Mapping[str, Column]) -> list[Column]:
    """Alias each metric expression with its name, for use in ``agg``."""
    return [metric.alias(name) for name, metric in metrics.items()]


def patient_totals(events: DataFrame, *, one_shuffle: bool = False) -> DataFrame:
    """Return the ``events`` count, distinct ``antigens`` count and ``latest_dose`` for each patient with events.

    All of a patient's records join to the same doses, so these totals apply regardless of a record's state or
    birth date. They are the only event data that the coverage and milestone tables need.

    With ``one_shuffle``, each task shuffles a set of antigens per patient. This is faster when a patient's events
    are co-located, as they are in the stored table.
    """
    antigen_count = (
        F.size(F.collect_set("antigen")).cast("bigint")
        if one_shuffle
        else F.count_distinct("antigen")
    )
    return (
        with_row_weights(events)
        .groupBy("patient_id")
        .agg(
            weighted_count().alias("events"),
            antigen_count.alias("antigens"),
            F.max("administration_date").alias("latest_dose"),
        )
    )


def coverage_by_state(
    events: DataFrame,
    patients: DataFrame,
    covered: int = targets.MIN_COVERED_ANTIGENS,
    high: int = targets.MIN_HIGH_COVERAGE_ANTIGENS,
) -> DataFrame:
    """Compute the share of patients with at least ``covered`` antigens, by state and Indigenous status."""
    return with_coverage_rates(
        coverage_counts(
            patient_totals(events, one_shuffle=True), patients, covered, high
        )
    )


def coverage_counts(
    totals: DataFrame,
    patients: DataFrame,
    covered: int = targets.MIN_COVERED_ANTIGENS,
    high: int = targets.MIN_HIGH_COVERAGE_ANTIGENS,
) -> DataFrame:
    """Aggregate ``patient_totals`` into coverage counts, which are additive across disjoint sets of patients.

    Each record of a vaccinated patient counts once for every distinct state and status combination recorded for
    that patient. This is computed by multiplication to avoid materialising the join fan-out.
    """
    records = (
        with_row_weights(patients)
        .groupBy("patient_id", *COVERAGE_KEY)
        .agg(weighted_count().alias(WEIGHT_COLUMN))
    )
    records = records.filter(F.col(WEIGHT_COLUMN) != 0)
    antigen_count = F.col("antigens")
    is_unvaccinated = F.isnull("events")
    return (
        records.withColumn(
            "variants", F.count("*").over(Window.partitionBy("patient_id"))
        )
        .dropna(subset="state")
        .join(totals, "patient_id", "left")
        .groupBy(*COVERAGE_KEY)
        .agg(
            weighted_sum(F.when(is_unvaccinated, 1).otherwise(F.col("variants"))).alias(
                "total_patients"
            ),
            weighted_sum(F.col("events")).alias("total_doses_administered"),
            weighted_sum(F.when(antigen_count >= high, F.col("variants"))).alias(
                "patients_5plus_antigens"
            ),
            weighted_sum(F.when(antigen_count >= covered, F.col("variants"))).alias(
                "patients_3plus_antigens"
            ),
            weighted_count(is_unvaccinated).alias("patients_no_vaccination"),
        )
    )


def with_coverage_rates(counts: DataFrame) -> DataFrame:
    """Add the derived rate columns to the coverage counts."""
    return counts.withColumns(
        {
            "coverage_rate_pct": percentage(
                "patients_3plus_antigens", "total_patients"
            ),
            "unvaccinated_rate_pct": percentage(
                "patients_no_vaccination", "total_patients"
            ),
            "avg_doses_per_patient": ratio(
                "total_doses_administered", "total_patients"
            ),
        }
    )


def _lag_sums() -> dict[str, Column]:
    lag = F.col("reporting_lag_days")
    return {"__lag_days": weighted_sum(lag), "__lags": weighted_count(lag.isNotNull())}


def _mean_lag() -> Column:
    return F.try_divide("__lag_days", "__lags").alias("avg_reporting_lag_days")


def monthly_vaccination_trends(
    events: DataFrame, since: date = targets.TRENDS_SINCE
) -> DataFrame:
    """Aggregate doses, patients, providers and mean reporting lag by month, patient state, antigen and funding."""
    counts = (
        trend_events(events, since)
        .groupBy(*TREND_KEY)
        .agg(
            *alias_metrics(trend_sums()),
            F.count_distinct("patient_id").alias("unique_patients"),
            F.count_distinct("provider_id").alias("active_providers"),
        )
    )
    return with_trend_rates(counts)


def trend_events(events: DataFrame, since: date = targets.TRENDS_SINCE) -> DataFrame:
    """Return weighted events on or after ``since``, with the ``TREND_KEY`` columns."""
    recent_events = with_row_weights(events).filter(
        F.col("administration_date") >= F.lit(since)
    )
    return recent_events.withColumns(
        {"month": month_start("administration_date"), "state": F.col("patient_state")}
    )


def trend_sums() -> dict[str, Column]:
    """Return the trend metrics that are additive across any partitioning of the events."""
    return {"doses_administered": weighted_count(), **_lag_sums()}


def with_trend_rates(counts: DataFrame) -> DataFrame:
    """Build the trend table from its counts, retaining the lag sum and count for incremental refresh."""
    return counts.select(
        *TREND_KEY,
        "doses_administered",
        "unique_patients",
        "active_providers",
        _mean_lag(),
        "__lag_days",
        "__lags",
    )


def provider_performance(
    events: DataFrame, late_after: int = targets.LATE_AFTER_DAYS
) -> DataFrame:
    """Compute activity, reporting timeliness and publicly funded share for each provider with events."""
    return with_performance_rates(
        performance_counts(performance_events(events), PERFORMANCE_KEY, late_after)
    )


def performance_counts(
    events: DataFrame, keys: Sequence[str], late_after: int = targets.LATE_AFTER_DAYS
) -> DataFrame:
    """Aggregate provider counts and activity dates by ``keys``. ``events`` must have a ``copies`` weight column."""
    return events.groupBy(*keys).agg(
        *alias_metrics(performance_sums(late_after)),
        *active_period(),
        F.count_distinct("patient_id").alias("unique_patients_served"),
        F.count_distinct("antigen").alias("distinct_vaccines_given"),
    )


def performance_events(events: DataFrame) -> DataFrame:
    """Return weighted events with the ``PERFORMANCE_KEY`` columns."""
    return with_row_weights(events).withColumn("state", F.col("provider_state"))


def performance_sums(late_after: int = targets.LATE_AFTER_DAYS) -> dict[str, Column]:
    """Return the provider metrics that are additive across any partitioning of the events."""
    return {
        "total_doses_administered": weighted_count(),
        "late_reports_count": weighted_count(F.col("reporting_lag_days") > late_after),
        "__funded": weighted_count(F.col("nip_funded") == "Y"),
        **_lag_sums(),
    }


def active_period() -> list[Column]:
    """Return aggregate expressions for a provider's first and last event dates."""
    return [
        F.min("administration_date").alias("first_vaccination_date"),
        F.max("administration_date").alias("last_vaccination_date"),
    ]


def with_performance_rates(counts: DataFrame) -> DataFrame:
    """Build the provider table from its counts, retaining the underlying sums for incremental refresh."""
    return counts.select(
        *PERFORMANCE_KEY,
        "total_doses_administered",
        "unique_patients_served",
        "distinct_vaccines_given",
        "first_vaccination_date",
        "last_vaccination_date",
        _mean_lag(),
        "late_reports_count",
        percentage("__funded", "total_doses_administered").alias("nip_funded_pct"),
        "__funded",
        "__lag_days",
        "__lags",
    )


def data_quality_summary(patients: DataFrame, doses: DataFrame) -> DataFrame:
    """Summarise date parse failures and missing fields in cleansed patients and doses. Always returns two rows."""
    return with_quality_rates(quality_counts(patients, doses))


def quality_counts(patients: DataFrame, doses: DataFrame) -> DataFrame:
    """Compute data quality counts, additive across any partitioning. Blank strings do not count as missing."""

    def count_issues(
        table: str,
        df: DataFrame,
        date_failed_col: str,
        no_name: Column,
        no_medicare: Column,
    ) -> DataFrame:
        return with_row_weights(df).agg(
            F.lit(table).alias("source_table"),
            weighted_count().alias("total_records"),
            weighted_count(F.col(date_failed_col)).alias("date_parse_failures"),
            weighted_count(no_name).alias("missing_names"),
            weighted_count(no_medicare).alias("missing_medicare"),
        )

    name_missing = F.isnull("first_name") | F.isnull("last_name")
    patient_counts = count_issues(
        "PATIENTS",
        patients,
        "dob_parse_failed",
        name_missing,
        F.isnull("medicare_number"),
    )
    dose_counts = count_issues(
        "VACCINATIONS", doses, "admin_date_parse_failed", F.lit(False), F.lit(False)
    )
    return patient_counts.unionByName(dose_counts)


def with_quality_rates(counts: DataFrame) -> DataFrame:
    """Add the date parse failure rate to the data quality counts."""
    return counts.withColumn(
        "date_failure_pct", percentage("date_parse_failures", "total_records")
    )


def childhood_coverage_milestones(
    events: DataFrame,
    patients: DataFrame,
    antigens: int = targets.MIN_MILESTONE_ANTIGENS,
    target: float = targets.COVERAGE_TARGET_PCT,
) -> DataFrame:
    """Compare coverage with the target at each childhood milestone, by state and Indigenous status."""
    return with_milestone_rates(
        milestone_counts(patient_totals(events, one_shuffle=True), patients, antigens),
        target,
    )


def milestone_counts(
    totals: DataFrame,
    patients: DataFrame,
    antigens: int = targets.MIN_MILESTONE_ANTIGENS,
) -> DataFrame:
    """Aggregate ``patient_totals`` into milestone counts, which are additive across disjoint sets of patients.

    Records are deduplicated on id, state, status and birth date. Each child is assigned the milestone of their
    latest dose, so adults fall under the last milestone and unvaccinated patients are excluded.
    See ``coverage.cohort_milestone_coverage`` for a stricter measure.
    """
    children = (
        with_row_weights(patients)
        .groupBy("patient_id", *COVERAGE_KEY, "date_of_birth")
        .agg(F.sign(weighted_count()).cast("bigint").alias(WEIGHT_COLUMN))
    )
    is_immunised = F.col("antigens") >= antigens
    return (
        skew_join(children, totals, "patient_id")
        .groupBy(
            milestone_on(F.col("date_of_birth"), F.col("latest_dose")).alias(
                "milestone"
            ),
            *COVERAGE_KEY,
        )
        .agg(
            weighted_count().alias("total_children"),
            weighted_count(is_immunised).alias("fully_immunised"),
        )
        .dropna(subset="milestone")
    )


def with_milestone_rates(
    counts: DataFrame, target: float = targets.COVERAGE_TARGET_PCT
) -> DataFrame:
    """Add the coverage rate, target and gap to the milestone counts. The gap uses the rounded rate."""
    rate = percentage("fully_immunised", "total_children")
    target_rate = F.lit(float(target))
    return counts.withColumns(
        {
            "coverage_rate_pct": rate,
            "target_rate_pct": target_rate,
            "gap_to_target_pct": point_difference(rate, target_rate),
        }
    )
