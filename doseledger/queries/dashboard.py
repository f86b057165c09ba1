"""Dashboard queries. They read materialized tables if the warehouse is up to date, and raw data otherwise."""

from pyspark.sql import DataFrame, SparkSession

from doseledger.jobs.publish import publish_antigen_matrix
from doseledger.plans import dashboard
from doseledger.plans.register import Register
from doseledger.queries.workspace import new_warehouse

# Filter values for the coverage detail report.
SELECTED_STATES = ("NSW", "QLD", "WA", "NT")
SELECTED_STATUS = "Indigenous only"


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total counts of patients, providers, doses and duplicates removed."""
    register = Register.from_folder(spark, data_dir)
    patients = register.patients("patient_id")
    providers = register.providers("provider_id")
    return dashboard.overview_kpis(
        patients, providers, register.doses("patient_id"), register.raw_vaccinations
    )


def vaccinations_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by patient state, in descending order of count."""
    return dashboard.vaccinations_by_state(
        Register.from_folder(spark, data_dir).weighted_events("patient_state")
    )


def vaccinations_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by age band at administration, in descending order of count."""
    events = Register.from_folder(spark, data_dir).weighted_events(
        "patient_dob", "administration_date"
    )
    return dashboard.vaccinations_by_age_group(events)


def top_vaccines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten antigen and brand pairs by dose count."""
    return dashboard.top_vaccines(
        Register.from_folder(spark, data_dir).weighted_events(
            "antigen", "vaccine_brand"
        )
    )


def coverage_state_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the state options for the coverage filter."""
    return dashboard.state_choices(
        Register.from_folder(spark, data_dir).patients("state")
    )


def coverage_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage metrics for the selected states and Indigenous status."""
    return dashboard.coverage_detail(
        Register.from_folder(spark, data_dir).coverage(),
        SELECTED_STATES,
        SELECTED_STATUS,
    )


def coverage_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by coverage for each status filter option."""
    return dashboard.coverage_state_summary(
        Register.from_folder(spark, data_dir).coverage()
    )


def national_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national coverage, the gap to target, and the best and worst state for each status filter option."""
    return dashboard.national_coverage(coverage_state_summary(spark, data_dir))


def trend_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend table sorted by month, with the lag rounded for display."""
    return dashboard.trend_detail(Register.from_folder(spark, data_dir).trends())


def monthly_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doses per month."""
    return dashboard.monthly_doses(Register.from_folder(spark, data_dir).trends())


def monthly_unique_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the trend groups' distinct patient counts by month."""
    return dashboard.monthly_unique_patients(
        Register.from_folder(spark, data_dir).trends()
    )


def antigen_trend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the month-by-antigen pivot of dose counts and return it in long format."""
    warehouse = new_warehouse(spark)
    trends = Register.from_folder(spark, data_dir).trends()
    cells = warehouse.store(
        "dashboard.antigen_trend_pivot", dashboard.antigen_cells(trends)
    )
    publish_antigen_matrix(warehouse, cells)
    return cells


def monthly_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the trend groups' reporting lags by month."""
    return dashboard.monthly_reporting_lag(
        Register.from_folder(spark, data_dir).trends()
    )


def provider_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for the top 500 providers by volume. The dashboard displays the first 50."""
    return dashboard.provider_leaderboard(
        Register.from_folder(spark, data_dir).performance()
    )


def provider_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider count, mean reporting lag and late report count for the leaderboard."""
    return dashboard.provider_kpis(provider_leaderboard(spark, data_dir))


def doses_by_provider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the leaderboard's doses by provider type."""
    return dashboard.doses_by_provider_type(provider_leaderboard(spark, data_dir))


def funded_rate_by_provider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the leaderboard's publicly funded rates by provider type."""
    return dashboard.funded_rate_by_provider_type(provider_leaderboard(spark, data_dir))


def quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and date parse failures for the cleansed patients and doses."""
    return dashboard.quality_kpis(Register.from_folder(spark, data_dir).quality())
