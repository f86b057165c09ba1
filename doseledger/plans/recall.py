"""Recall reports on the recipients and providers of each vaccine lot.

Doses with invalid dates or unmatched ids are included, because a recall must cover every recipient.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.functions.text import is_non_empty
from doseledger.operators.joins import null_safe_join, skew_join

LOT_KEY = ("vaccine_brand", "batch_number")


def recall_list(doses: DataFrame, patients: DataFrame) -> DataFrame:
    """Return one row per lot and patient, with the patient's current phone and email where available."""
    recipients = (
        doses.filter(is_non_empty("batch_number"))
        .groupBy(*LOT_KEY, "patient_id")
        .agg(
            F.count("*").alias("doses"),
            F.min("administration_date").alias("first_date"),
            F.max("administration_date").alias("last_date"),
        )
    )
    contacts = patients.select("patient_id", "phone", "email")
    return skew_join(recipients, contacts, "patient_id", "left").select(
        *recipients.columns, "phone", "email"
    )


def recall_index(doses: DataFrame, recipients: DataFrame) -> DataFrame:
    """Summarise the recall scope of each lot. ``recipients`` must be the ``recall_list`` of the same doses."""
    lot_totals = recipients.groupBy(*LOT_KEY).agg(
        F.sum("doses").alias("doses"),
        F.count("*").alias("patients"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count_if(is_non_empty("phone") | is_non_empty("email")).alias(
            "reachable_patients"
        ),
    )
    provider_counts = doses.groupBy(*LOT_KEY).agg(
        F.count_distinct("provider_id").alias("providers")
    )
    return null_safe_join(lot_totals, provider_counts, LOT_KEY).select(
        *LOT_KEY,
        "doses",
        "patients",
        "providers",
        "first_date",
        "last_date",
        "reachable_patients"
    )
