"""Provider activity queries: patient reach, reporting timeliness, networks and vaccine lot recalls."""

from pyspark.sql import DataFrame, SparkSession

from doseledger.plans import activity, providers, recall, sketches
from doseledger.plans.register import Register
from doseledger.queries.workspace import new_warehouse
from doseledger.session import truncate_lineage


def monthly_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct patient counts per state and month, with trailing-year and first-time counts."""
    events = Register.from_folder(spark, data_dir).weighted_events(
        "patient_id", "patient_state", "administration_date"
    )
    return activity.monthly_distinct_patients(events)


def approx_patient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients and providers by state and month, and at each rollup level."""
    register = Register.from_folder(spark, data_dir)
    events = register.weighted_events(
        "patient_id", "provider_id", "patient_state", "administration_date"
    )
    return sketches.estimate_patient_reach(events)


def reporting_delay_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each month's dose count after each subsequent month of loads."""
    return activity.reporting_delay_triangle(
        Register.from_folder(spark, data_dir).raw_vaccinations
    )


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 reporting lag by provider type and state."""
    register = Register.from_folder(spark, data_dir)
    return sketches.lag_percentiles(
        register.weighted_events(
            "provider_type", "provider_state", "reporting_lag_days"
        )
    )


def working_day_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each provider against the target of reporting within ten working days."""
    register = Register.from_folder(spark, data_dir)
    doses = register.doses(
        "provider_id", "administration_date", "reporting_date", "reporting_lag_days"
    )
    return providers.working_day_timeliness(doses)


def provider_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's volume and late reporting with peers of the same type and state."""
    return providers.peer_ranking(Register.from_folder(spark, data_dir).performance())


def provider_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of providers with high patient overlap."""
    return providers.networks(
        Register.from_folder(spark, data_dir).weighted_events(
            "provider_id", "patient_id"
        )
    )


def batch_recall_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recall contact list and return the recall size for each vaccine lot."""
    register = Register.from_folder(spark, data_dir)
    doses = truncate_lineage(
        register.doses(
            *recall.LOT_KEY, "patient_id", "provider_id", "administration_date"
        )
    )
    recipients = recall.recall_list(
        doses, register.current_patients("patient_id", "phone", "email")
    )
    return recall.recall_index(
        doses, new_warehouse(spark).store("gold.recall_list", recipients)
    )
