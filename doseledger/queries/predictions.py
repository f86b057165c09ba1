"""Machine learning queries. Predictive models are trained on data before the reporting year and shown with actuals."""

from pyspark.sql import DataFrame, SparkSession

from doseledger.models import forecast, lapse, late_reports, linkage, nowcast, segments
from doseledger.plans.register import Register
from doseledger.queries.workspace import YEAR_START


def late_report_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new dose is reported more than ten days late."""
    register = Register.from_folder(spark, data_dir)
    providers = register.current_providers("provider_id", "provider_type")
    return late_reports.late_report_risk(
        register.doses(*late_reports.INPUT_COLUMNS), providers, YEAR_START
    )


def lapse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each previously vaccinated patient has no dose in the year, to target reminders."""
    register = Register.from_folder(spark, data_dir)
    patients = register.current_patients("patient_id", "date_of_birth")
    return lapse.lapse_risk(
        patients, register.doses("patient_id", "administration_date"), YEAR_START
    )


def monthly_dose_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a year of monthly dose counts for each state and antigen, alongside actuals."""
    return forecast.monthly_dose_forecast(
        Register.from_folder(spark, data_dir).trends(), YEAR_START
    )


def monthly_dose_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly dose counts as of the start of the year, with delay-adjusted estimates and final actuals."""
    return nowcast.monthly_dose_nowcast(
        Register.from_folder(spark, data_dir).raw_vaccinations, YEAR_START
    )


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all providers into five segments by volume, late reporting and funding."""
    return segments.provider_segments(
        Register.from_folder(spark, data_dir).performance()
    )


def probabilistic_patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of patient ids with their estimated match probability and supporting evidence."""
    return linkage.fit_linkage(
        Register.from_folder(spark, data_dir).patients()
    ).scored_pairs()


def patient_linkage_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learned match weight for each type of agreement between two patient records."""
    return linkage.fit_linkage(
        Register.from_folder(spark, data_dir).patients()
    ).weights()
