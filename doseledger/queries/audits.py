"""Data quality audits: dropped, duplicate and invalid reports, and raw column profiling."""

from pyspark.sql import DataFrame, SparkSession

from doseledger.plans import audits, feedback, sketches
from doseledger.plans.register import Register
from doseledger.queries.workspace import new_warehouse


def vaccination_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, superseded, unmatched and accepted dose reports per load."""
    return audits.vaccination_reconciliation(Register.from_folder(spark, data_dir))


def unmatched_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the doses excluded from the event table, with all reasons for exclusion."""
    unmatched = audits.unmatched_vaccinations(Register.from_folder(spark, data_dir))
    return new_warehouse(spark).store("quarantine.unmatched_vaccinations", unmatched)


def unmatched_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched ids that would match after normalizing case or whitespace, with affected dose counts."""
    return feedback.id_repairs(Register.from_folder(spark, data_dir))


def unreadable_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats that fail to parse, so that senders can correct them."""
    return feedback.unreadable_date_formats(Register.from_folder(spark, data_dir))


def load_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing ids and unparseable dates per load date, flagging days well above the baseline."""
    return feedback.load_quality(Register.from_folder(spark, data_dir))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List doses with duplicate reports, the retained report, and any provider or funding conflicts."""
    return audits.duplicate_audit(Register.from_folder(spark, data_dir))


def repeated_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate patient and provider ids and the extra events they cause through join fan-out."""
    return audits.repeated_dimension_ids(Register.from_folder(spark, data_dir))


def near_duplicate_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates left after deduplication: same patient and antigen, at most three days apart."""
    return audits.near_duplicate_doses(Register.from_folder(spark, data_dir))


def dose_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find doses with impossible dates, an invalid dose number, or a vial also recorded for another patient."""
    return audits.dose_validation(Register.from_folder(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column for nulls, blanks, padding, distinct values and length."""
    return audits.raw_column_profile(Register.from_folder(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts of frequent values in the raw dose feed: placeholder ids and dominant providers, lots or vials."""
    columns = ["patient_id", "provider_id", "batch_number", "vial_serial_number"]
    return sketches.estimate_frequent_values(
        Register.from_folder(spark, data_dir).raw_vaccinations, columns
    )
