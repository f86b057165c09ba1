"""Patient history and identity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from doseledger.plans import histories, identity
from doseledger.plans.register import Register
from doseledger.queries.workspace import new_warehouse
from doseledger.schemas import LOADED_AT
from doseledger.session import truncate_lineage


def patient_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each patient's address history with validity ranges."""
    periods = histories.address_history(
        Register.from_folder(spark, data_dir).raw_patients
    )
    return new_warehouse(spark).store("silver.patient_address_history", periods)


def doses_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count doses by year and the patient's state of residence at administration. Each dose is counted once."""
    register = Register.from_folder(spark, data_dir)
    doses = register.doses("patient_id", "administration_date")
    return histories.doses_by_residence(
        doses, histories.address_history(register.raw_patients)
    )


def patient_dose_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's full dose history in date order."""
    register = Register.from_folder(spark, data_dir)
    patients = register.current_patients("patient_id", "full_name", "date_of_birth")
    return histories.dose_history(
        patients, register.doses("patient_id", *histories.HISTORY_ENTRY)
    )


def patient_dose_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dose histories in pages of bounded size, for skewed data where one id has a very large number of doses."""
    register = Register.from_folder(spark, data_dir)
    doses = register.doses("patient_id", *histories.HISTORY_ENTRY)
    return histories.dose_history_pages(
        register.patients("patient_id").distinct(), doses
    )


def dose_series_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient retention and the interval between consecutive doses for each antigen."""
    register = Register.from_folder(spark, data_dir)
    events = register.weighted_events(
        "patient_id", "antigen", "dose_number", "administration_date"
    )
    return histories.dose_series_dropout(events)


def patient_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ids that may belong to the same person, using fuzzy name matching."""
    return identity.match_candidates(Register.from_folder(spark, data_dir).patients())


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ids that belong to the same person, linking transitively across card and address changes."""
    return identity.identity_clusters(Register.from_folder(spark, data_dir).patients())


def linked_person_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state coverage per person rather than per id, combining doses across linked ids."""
    register = Register.from_folder(spark, data_dir)
    return identity.linked_person_coverage(
        truncate_lineage(identity.persons(register.patients())),
        register.current_patients("patient_id", "state", LOADED_AT),
        register.attributed_doses("patient_id", "antigen"),
    )
