"""Metrics for the dashboard's five pages: overview, coverage, trends, providers and data quality."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.dates import age_band
from doseledger.functions.ratios import percentage, point_difference
from doseledger.functions.weights import weighted_count, with_row_weights
from doseledger.operators.pivot import zero_filled_counts
from doseledger.plans.gold import PERFORMANCE_KEY, TREND_KEY
from doseledger.targets import COVERAGE_TARGET_PCT

# Maps each status filter option to the ``is_indigenous`` values it matches.
STATUS_FILTERS = {
    "All": (True, False),
    "Indigenous only": (True,),
    "Non-indigenous only": (False,),
}


def overview_kpis(
    patients: DataFrame, providers: DataFrame, doses: DataFrame, raw_doses: DataFrame
) -> DataFrame:
    """Return the overview counts in one row. ``duplicates_removed`` includes reports dropped for a missing id."""
    tables = {
        "total_patients": patients,
        "total_providers": providers,
        "total_vaccinations": doses,
        "raw_vaccinations": raw_doses,
    }
    labelled = reduce(
        DataFrame.union,
        [df.select(F.lit(name).alias("table")) for name, df in tables.items()],
    )
    counts = labelled.agg(
        *[F.count_if(F.col("table") == name).alias(name) for name in tables]
    )
    return counts.withColumn(
        "duplicates_removed", F.col("raw_vaccinations") - F.col("total_vaccinations")
    )


def _count_descending(
    events: DataFrame, group_cols: dict[str, Column], count: str
) -> DataFrame:
    counts = (
        with_row_weights(events)
        .withColumns(group_cols)
        .groupBy(*group_cols)
        .agg(weighted_count().alias(count))
    )
    return counts.orderBy(
        F.desc(count), *[F.asc_nulls_last(column) for column in group_cols]
    )


def vaccinations_by_state(events: DataFrame) -> DataFrame:
    """Count events per patient state, in descending order. Null states form their own group."""
    return _count_descending(events, {"state": F.col("patient_state")}, "vaccinations")


def vaccinations_by_age_group(events: DataFrame) -> DataFrame:
    """Count events per age band on the administration date, in descending order."""
    return _count_descending(
        events,
        {"age_group": age_band("patient_dob", "administration_date")},
        "vaccinations",
    )


def top_vaccines(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` (antigen, brand) pairs by number of doses."""
    return _count_descending(
        events, {name: F.col(name) for name in ("antigen", "vaccine_brand")}, "doses"
    ).limit(count)


def state_choices(rows: DataFrame) -> DataFrame:
    """Return the state filter options from either the coverage table or the patient table."""
    return rows.select("state").dropna().distinct().orderBy("state")


def _has_status(status: str) -> Column:
    if status not in STATUS_FILTERS:
        raise ValueError(
            f"status must be one of {list(STATUS_FILTERS)}, not {status!r}"
        )
    return F.col("is_indigenous").isin(*STATUS_FILTERS[status])


def coverage_detail(
    coverage: DataFrame, states: Sequence[str] | None = None, status: str = "All"
) -> DataFrame:
    """Filter the coverage table by state (default: all) and Indigenous status."""
    filtered = (
        coverage
        if states is None
        else coverage.filter(F.col("state").isin(list(states)))
    )
    return filtered.filter(_has_status(status)).select(
        "state",
        "is_indigenous",
        "total_patients",
        F.col("patients_3plus_antigens").alias("covered"),
        F.col("coverage_rate_pct").alias("coverage_pct"),
    )


def coverage_state_summary(
    coverage: DataFrame, states: Sequence[str] | None = None
) -> DataFrame:
    """Return the selected states ordered by coverage, for each status filter option."""
    matching_filters = F.array_compact(
        F.array(*[F.when(_has_status(status), status) for status in STATUS_FILTERS])
    )
    return (
        coverage_detail(coverage, states)
        .withColumn("status_filter", F.explode(matching_filters))
        .groupBy("status_filter", "state")
        .agg(
            F.sum("total_patients").alias("total_patients"),
            F.sum("covered").alias("covered"),
        )
        .withColumn(
            "coverage_pct", percentage("covered", "total_patients", half_even=True)
        )
        .orderBy("status_filter", F.desc("coverage_pct"), "state")
    )


def national_coverage(
    state_summary: DataFrame, target_pct: float = COVERAGE_TARGET_PCT
) -> DataFrame:
    """Return overall coverage (0 for a filter with no patients), the gap to target, and the best and worst state."""
    filter_options = state_summary.sparkSession.tvf.explode(
        F.lit(list(STATUS_FILTERS))
    ).toDF("status_filter")
    sort_key = F.when(
        F.isnotnull("state"),
        F.struct((-F.col("coverage_pct")).alias("behind"), "state", "coverage_pct"),
    )
    national_pct = F.coalesce(
        percentage(F.sum("covered"), F.sum("total_patients"), half_even=True),
        F.lit(0.0),
    )
    return (
        state_summary.unionByName(filter_options, allowMissingColumns=True)
        .groupBy("status_filter")
        .agg(
            national_pct.alias("national_pct"),
            point_difference(national_pct, F.lit(target_pct)).alias(
                "gap_to_target_pct"
            ),
            F.min(sort_key)["state"].alias("highest_state"),
            F.min(sort_key)["coverage_pct"].alias("highest_pct"),
            F.max(sort_key)["state"].alias("lowest_state"),
            F.max(sort_key)["coverage_pct"].alias("lowest_pct"),
        )
    )


def coverage_page(
    coverage: DataFrame, states: Sequence[str] | None = None, status: str = "All"
) -> DataFrame:
    """Rank the selected states for one status filter, adding that selection's national metrics to each row.

    A selection that matches nothing returns one row, with a national coverage of 0.
    """
    is_selected = F.col("status_filter") == status
    summary = coverage_state_summary(
        coverage.filter(_has_status(status)), states
    ).filter(is_selected)
    rank_window = Window.partitionBy("status_filter").orderBy(
        F.desc("coverage_pct"), "state"
    )
    ranked = summary.withColumn(
        "position", F.row_number().over(rank_window).cast("bigint")
    )
    page = (
        national_coverage(summary)
        .filter(is_selected)
        .join(ranked, "status_filter", "left")
    )
    national_cols = [
        "national_pct",
        "gap_to_target_pct",
        "highest_state",
        "lowest_state",
    ]
    return page.select(
        "state", "position", "total_patients", "covered", "coverage_pct", *national_cols
    ).orderBy("position")


def trend_detail(trends: DataFrame) -> DataFrame:
    """Return the trends ordered by month, with the reporting lag rounded to one decimal place."""
    lag = F.round("avg_reporting_lag_days", 1).alias("avg_lag_days")
    return trends.select(
        *TREND_KEY, "doses_administered", "unique_patients", "active_providers", lag
    ).orderBy("month")


def _aggregate_by_month(trends: DataFrame, agg_expr: Column) -> DataFrame:
    return trends.groupBy("month").agg(agg_expr).orderBy("month")


def _mean_of_rounded(column: str) -> Column:
    """Return the unweighted mean of values with up to two decimals, summed as integers to be order-independent."""
    hundredths = F.round(F.col(column) * 100).cast("bigint")
    return F.try_divide(F.sum(hundredths), F.count(column) * 100).alias(column)


def monthly_doses(trends: DataFrame) -> DataFrame:
    """Sum doses per month. Months with no doses are omitted."""
    return _aggregate_by_month(
        trends, F.sum("doses_administered").alias("doses_administered")
    )


def monthly_unique_patients(trends: DataFrame) -> DataFrame:
    """Sum the trend groups' distinct patient counts per month. A patient with two antigens in a month counts twice."""
    return _aggregate_by_month(
        trends, F.sum("unique_patients").alias("unique_patients")
    )


def monthly_reporting_lag(trends: DataFrame) -> DataFrame:
    """Average the trend groups' rounded reporting lags per month, without weighting by group size."""
    return _aggregate_by_month(trend_detail(trends), _mean_of_rounded("avg_lag_days"))


def antigen_cells(trends: DataFrame) -> DataFrame:
    """Return zero-filled dose counts by month and antigen, in long format."""
    return zero_filled_counts(
        trends.withColumnRenamed("doses_administered", "doses"),
        "month",
        "antigen",
        "doses",
    )


def provider_leaderboard(performance: DataFrame, count: int = 500) -> DataFrame:
    """Return the top ``count`` providers by doses, numbered from 1. The limit keeps the unpartitioned window small."""
    order_by = [
        F.desc("total_doses_administered"),
        *[F.asc_nulls_last(column) for column in PERFORMANCE_KEY],
    ]
    top_providers = performance.orderBy(*order_by).limit(count)
    return top_providers.select(
        F.row_number().over(Window.orderBy(*order_by)).cast("bigint").alias("position"),
        "practice_name",
        "provider_type",
        "state",
        "total_doses_administered",
        "unique_patients_served",
        "distinct_vaccines_given",
        "avg_reporting_lag_days",
        "late_reports_count",
        "nip_funded_pct",
    ).orderBy("position")


def provider_kpis(leaderboard: DataFrame) -> DataFrame:
    """Return KPIs for the leaderboard providers. The reporting lag is an unweighted mean across providers."""
    # Round to twelve decimal places first so that floating-point error cannot affect half-even tie-breaking.
    mean_lag = F.round(
        F.avg(F.col("avg_reporting_lag_days").cast("decimal(26,16)")), 12
    )
    return leaderboard.agg(
        F.count("*").alias("total_providers"),
        F.bround(mean_lag, 1).cast("double").alias("avg_reporting_lag_days"),
        F.coalesce(F.sum("late_reports_count"), F.lit(0)).alias("late_reports"),
    )


def _aggregate_by_provider_type(leaderboard: DataFrame, agg_expr: Column) -> DataFrame:
    return (
        leaderboard.dropna(subset="provider_type")
        .groupBy("provider_type")
        .agg(agg_expr)
        .orderBy("provider_type")
    )


def doses_by_provider_type(leaderboard: DataFrame) -> DataFrame:
    """Sum the leaderboard providers' doses per non-null provider type."""
    return _aggregate_by_provider_type(
        leaderboard, F.sum("total_doses_administered").alias("total_doses_administered")
    )


def funded_rate_by_provider_type(leaderboard: DataFrame) -> DataFrame:
    """Return the unweighted mean of the leaderboard providers' funded rates per non-null provider type."""
    return _aggregate_by_provider_type(leaderboard, _mean_of_rounded("nip_funded_pct"))


def quality_kpis(quality: DataFrame) -> DataFrame:
    """Select the KPI columns from the data quality summary."""
    return quality.select(
        "source_table", "total_records", "date_parse_failures", "date_failure_pct"
    )
