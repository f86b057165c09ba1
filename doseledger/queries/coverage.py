"""Vaccination coverage queries by age, cohort, location and time."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from doseledger.plans import coverage
from doseledger.plans.register import Register
from doseledger.queries.workspace import YEAR_END, YEAR_START


def _load_patients_and_doses(
    spark: SparkSession, data_dir: str, *patient_columns: str
) -> tuple[DataFrame, DataFrame]:
    register = Register.from_folder(spark, data_dir)
    doses = register.attributed_doses(
        "patient_id", "provider_id", "antigen", "administration_date"
    )
    return register.current_patients("patient_id", "state", *patient_columns), doses


def coverage_by_state_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage for every combination of state, age band and Indigenous status, with all subtotals."""
    patients, doses = _load_patients_and_doses(
        spark, data_dir, "date_of_birth", "is_indigenous"
    )
    return coverage.coverage_by_state_age(patients, doses, YEAR_END)


def coverage_equity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's crude and age-adjusted coverage gap between Indigenous and other patients."""
    return coverage.equity_gap(coverage_by_state_age(spark, data_dir))


def cohort_milestone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute milestone coverage by birth year, counting only on-time doses, with all children in the denominator."""
    return coverage.cohort_milestone_coverage(
        *_load_patients_and_doses(spark, data_dir, "date_of_birth"), YEAR_END
    )


def postcode_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each state's postcodes by the number of patients still needed to reach the coverage target."""
    return coverage.postcode_coverage_gaps(
        *_load_patients_and_doses(spark, data_dir, "postcode")
    )


def undervaccinated_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients with fewer than three antigens for follow-up, with their latest dose and provider."""
    return coverage.undervaccinated_patients(
        *_load_patients_and_doses(spark, data_dir, "postcode", "date_of_birth")
    )


def coverage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative coverage by month for each state's current patients."""
    return coverage.coverage_growth(*_load_patients_and_doses(spark, data_dir))


def coverage_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current coverage table with its snapshot as of the start of the reporting year."""
    return coverage.coverage_snapshot_diff(
        Register.from_folder(spark, data_dir), datetime.combine(YEAR_START, time())
    )
