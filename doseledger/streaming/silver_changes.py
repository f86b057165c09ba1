"""Incremental maintenance of the silver tables from inserted and retracted raw rows.

Each rule returns the rows to insert (``copies`` 1) and to retract (-1). It looks up the stored rows for the ids in
the batch and writes only what changes. There is no watermark: a correction may replace a dose of any age.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.weights import WEIGHT_COLUMN, multiset_diff
from doseledger.operators.id_set import IdSet
from doseledger.operators.joins import (
    is_broadcastable,
    null_safe_join,
    bloom_filter_rows,
)
from doseledger.operators.ranking import keep_first, keep_first_in_key_order
from doseledger.plans import silver
from doseledger.schemas import PATIENT_FEED, VACCINATION_FEED, Feed
from doseledger.session import set_aside
from doseledger.sources.tables import Change, Snapshot, drop_internal_columns


def patient_changes(raw: Change) -> DataFrame:
    """Cleanse the inserted and retracted patient records, without deduplicating them."""
    return silver.patient_records(raw.rows).select(
        *silver.cleansed_columns(silver.patient_rules()), WEIGHT_COLUMN
    )


def provider_changes(raw: Change) -> DataFrame:
    """Cleanse the inserted and retracted provider records, without deduplicating them."""
    return raw.rows.dropna(subset="provider_id").select(
        *silver.cleansed_columns(silver.provider_rules()), WEIGHT_COLUMN
    )


def current_patient_changes(stored: Snapshot, raw: Change) -> DataFrame:
    """Return the inserts and retractions that maintain the latest record for each patient."""
    changes = _compute_dedup_changes(
        stored, raw, PATIENT_FEED, silver.patient_records, ["patient_id"]
    )
    return changes.select(
        *silver.cleansed_columns(silver.current_patient_rules()), WEIGHT_COLUMN
    )


def all_doses(raw_vaccinations: DataFrame) -> DataFrame:
    """Compute ``silver.vaccinations``. Most doses are reported only once and are cleansed without a shuffle."""
    reports = silver.dose_reports(raw_vaccinations)
    possible_duplicates, unique_reports = _split(
        reports, silver.DOSE_KEY, _find_duplicate_hashes(reports, silver.DOSE_KEY)
    )
    latest = silver.vaccinations(possible_duplicates.select(raw_vaccinations.columns))
    return latest.unionByName(
        unique_reports.select(silver.cleansed_columns(silver.dose_rules()))
    )


def _key_hash(key: Sequence[str]) -> Column:
    """Return a 40-bit hash of the key. A collision only costs a full key comparison."""
    return F.shiftrightunsigned(F.xxhash64(*key), 24).alias("code")


def _find_duplicate_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return set_aside(
        rows.groupBy(_key_hash(key)).count().filter("count > 1").select("code"),
        "repeated-keys",
    )


def _split(rows: DataFrame, key: Sequence[str], hashes: DataFrame) -> list[DataFrame]:
    """Split ``rows`` into those whose key hash may be in ``hashes`` and the rest."""
    return [
        bloom_filter_rows(rows.select("*", _key_hash(key)), hashes, ["code"], how).drop(
            "code"
        )
        for how in ("left_semi", "left_anti")
    ]


def dose_changes(stored: Snapshot, raw: Change) -> DataFrame:
    """Return the inserts and retractions that maintain the latest report for each dose."""
    changes = _compute_dedup_changes(
        stored, raw, VACCINATION_FEED, silver.dose_reports, silver.DOSE_KEY
    )
    return changes.select(*silver.cleansed_columns(silver.dose_rules()), WEIGHT_COLUMN)


def _compute_dedup_changes(
    stored: Snapshot,
    raw: Change,
    feed: Feed,
    filter_valid: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
) -> DataFrame:
    """Return the inserts and retractions that maintain the latest row per ``key``.

    New rows only need comparing with the stored latest row, so raw history is read only to find replacements for
    retracted rows. A row that is resent unchanged is a no-op, because ties favour the stored row. Key hashes identify
    the stored and new rows that may have duplicates; the rest are not shuffled.
    """
    patient_filter = raw.lookup("patient_id")
    ordering = silver.dedup_ordering(feed)
    existing = filter_valid(
        silver.restore_raw_rows(stored.rows(**patient_filter), feed)
    )
    batch = filter_valid(raw.rows)
    if any(folder.withdraws for folder in raw.folders):
        history = bloom_filter_rows(
            filter_valid(raw.after.rows(**patient_filter)), batch, key
        )
        return multiset_diff(
            bloom_filter_rows(existing, batch, key), keep_first(history, key, ordering)
        )
    duplicate_hashes = _find_duplicate_hashes(
        existing.select(*key).union(batch.select(*key)), key
    )
    (existing_candidates, _), (batch_candidates, batch_unique) = _split(
        existing, key, duplicate_hashes
    ), _split(batch, key, duplicate_hashes)
    batch_latest = keep_first_in_key_order(batch_candidates, key[::-1], ordering)
    window = Window.partitionBy(F.xxhash64(*key), *key).orderBy(
        *ordering, WEIGHT_COLUMN
    )
    candidates = existing_candidates.withColumn(WEIGHT_COLUMN, F.lit(-1)).unionByName(
        batch_latest
    )
    candidates = candidates.withColumn("winner", F.first(WEIGHT_COLUMN).over(window))
    return (
        candidates.filter(F.col("winner") > 0).drop("winner").unionByName(batch_unique)
    )


def event_changes(doses: Change, patients: Change, providers: Change) -> DataFrame:
    """Return the event inserts and retractions caused by changes to doses, patient records and provider records.

    Each input row is inserted (1), retracted (-1) or unchanged (0). A joined row is inserted if any of its inputs is
    inserted and none is retracted, and retracted if any is retracted and none is inserted.
    """
    changed_patients = patients.ids("patient_id")
    by_patient = doses.standing(patient_id=changed_patients)
    by_provider = changed_patients.exclude(
        doses.standing(provider_id=providers.ids("provider_id")), "patient_id"
    )
    changed, unchanged = (
        rows.dropna(subset="administration_date").select(
            *silver.EVENT_DOSE_COLUMNS, *silver.DOSE_KEY[1:], WEIGHT_COLUMN
        )
        for rows in (doses.rows, by_patient.unionByName(by_provider))
    )
    affected_doses = changed.union(set_aside(unchanged, "concerned-doses"))

    def lookup_details(records: Change, entity: str) -> DataFrame:
        ids = IdSet(affected_doses.select(f"{entity}_id"), exact=False)
        unchanged_records = (
            records.standing()
            if doses.is_large
            else records.standing(**{f"{entity}_id": ids})
        )
        return silver.select_all_event_details(
            unchanged_records.union(records.rows),
            entity,
            F.col(WEIGHT_COLUMN).alias(entity),
        )

    dimensions = lookup_details(patients, "patient"), lookup_details(
        providers, "provider"
    )
    joined = silver.join_full_doses(
        affected_doses,
        *dimensions,
        few_providers=is_broadcastable(providers.after.rows()),
    )
    weight = F.greatest(WEIGHT_COLUMN, "patient", "provider", F.lit(0)) + F.least(
        WEIGHT_COLUMN, "patient", "provider", F.lit(0)
    )
    return joined.filter(weight != 0).select(
        *silver.EVENT_COLUMNS, *silver.EVENT_KEY[1:], weight.alias(WEIGHT_COLUMN)
    )


def dose_upserts(doses: Change) -> DataFrame:
    """Return one row per inserted or updated dose, with its previous id, provider and funding."""
    columns = drop_internal_columns(doses.rows).drop(WEIGHT_COLUMN).columns
    inserted = doses.rows.filter(F.col(WEIGHT_COLUMN) > 0)
    retracted = doses.rows.filter(F.col(WEIGHT_COLUMN) < 0)
    previous = retracted.select(*silver.DOSE_KEY, F.struct(*columns).alias("previous"))
    tracked_columns = ("vaccination_id", "provider_id", "nip_funded")
    return (
        null_safe_join(inserted, previous, silver.DOSE_KEY, "left")
        .filter(~F.struct(*columns).eqNullSafe(F.col("previous")))
        .select(
            F.when(F.isnull("previous"), "insert").otherwise("update").alias("change"),
            *columns,
            *[
                F.col(f"previous.{name}").alias(f"previous_{name}")
                for name in tracked_columns
            ],
        )
    )


def net_changes(change: Change) -> DataFrame:
    """Return each distinct row whose count changed, with the net difference in ``delta``."""
    rows = drop_internal_columns(change.rows)
    return (
        rows.groupBy(*rows.drop(WEIGHT_COLUMN).columns)
        .agg(F.sum(WEIGHT_COLUMN).alias("delta"))
        .filter(F.col("delta") != 0)
    )
