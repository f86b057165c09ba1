"""Silver layer: cleansed patients and providers, deduplicated doses, and the event table that joins them."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.functions.packing import pack_columns, unpack_columns
from doseledger.functions.parsing import parse_date, parse_whole_number
from doseledger.functions.text import (
    blank_to_null,
    full_name,
    normalize_code,
    tidy_name,
)
from doseledger.operators.joins import is_broadcastable, skew_join
from doseledger.operators.ranking import keep_first, keep_first_in_key_order
from doseledger.schemas import (
    LOAD_KEY,
    LOADED_AT,
    PATIENT_FEED,
    PROVIDER_FEED,
    SOURCE_FILE,
    VACCINATION_FEED,
    Feed,
)

# The statuses that count as Indigenous, and the default for a missing status.
INDIGENOUS_STATUSES = ("Aboriginal", "Torres Strait Islander", "Both")
STATUS_NOT_STATED = "Not Stated"

# Deduplication key for dose reports: patient, raw antigen, raw dose number and parsed administration date.
# All unparseable dates are treated as equal.
DOSE_KEY = ("patient_id", "__sent_antigen", "__sent_dose_number", "__given_on")

# Key used to retract events: the dose key plus the loads that the patient and provider records came from.
EVENT_KEY = (*DOSE_KEY, "__patient_load", "__provider_load")

# Raw fields that pass through cleansing unchanged.
_PASSTHROUGH_COLUMNS = {
    "vaccination_id",
    "patient_id",
    "provider_id",
    "medicare_number",
    LOADED_AT,
    SOURCE_FILE,
}

# High-cardinality dose fields that cleansing rarely modifies. The raw value is stored only when it differs.
_RARELY_MODIFIED_FIELDS = (
    "batch_number",
    "administration_date",
    "reporting_date",
    "vial_serial_number",
)

# Event table columns: dose columns, then patient and provider columns mapped as event name -> source name.
EVENT_DOSE_COLUMNS = (
    "vaccination_id",
    "patient_id",
    "provider_id",
    "vaccine_brand",
    "antigen",
    "dose_number",
    "batch_number",
    "administration_date",
    "reporting_date",
    "reporting_lag_days",
    "administration_site",
    "route",
    "nip_funded",
    "school_program",
    "vial_serial_number",
)
EVENT_PATIENT_COLUMNS = {
    "patient_first_name": "first_name",
    "patient_last_name": "last_name",
    "patient_dob": "date_of_birth",
    "patient_gender": "gender",
    "patient_indigenous_status": "indigenous_status",
    "patient_is_indigenous": "is_indigenous",
    "patient_state": "state",
    "patient_postcode": "postcode",
}
EVENT_PROVIDER_COLUMNS = {
    "provider_type": "provider_type",
    "practice_name": "practice_name",
    "provider_full_name": "provider_full_name",
    "provider_state": "state",
}
EVENT_COLUMNS = (*EVENT_DOSE_COLUMNS, *EVENT_PATIENT_COLUMNS, *EVENT_PROVIDER_COLUMNS)

# These vary most between doses. Packing them last lets the other fields form a common prefix that compresses well.
_TRAILING_PACKED_COLUMNS = (
    "batch_number",
    "administration_date",
    "reporting_lag_days",
    "vial_serial_number",
    "vaccination_id",
)

# Raw fields that are identical across versions of a record, and the cleansed columns determined by the dose key.
_VERSION_INVARIANT_FIELDS = {"patient_id", "antigen", "dose_number"}
_DOSE_KEY_DEPENDENT_COLUMNS = {
    *_VERSION_INVARIANT_FIELDS,
    "administration_date",
    "admin_date_parse_failed",
}

# Maps derived columns with no raw field of the same name to the last raw field they depend on.
_LAST_RAW_FIELD = {
    "full_name": "last_name",
    "provider_full_name": "provider_last_name",
    "dob_parse_failed": "date_of_birth",
    "is_indigenous": "indigenous_status",
    "reporting_lag_days": "reporting_date",
}


@cache
def patient_rules() -> Mapping[str, Column]:
    """Return the cleansing expression for each patient column. ``full_name`` and ``is_indigenous`` use raw values."""
    date_of_birth = parse_date("date_of_birth")
    return {
        "patient_id": F.col("patient_id"),
        "medicare_number": F.col("medicare_number"),
        "first_name": tidy_name("first_name"),
        "last_name": tidy_name("last_name"),
        "full_name": full_name("first_name", "last_name"),
        "date_of_birth": date_of_birth,
        "dob_parse_failed": date_of_birth.isNull(),
        "gender": normalize_code("gender"),
        "indigenous_status": F.coalesce(
            blank_to_null("indigenous_status"), F.lit(STATUS_NOT_STATED)
        ),
        "is_indigenous": F.coalesce(
            F.col("indigenous_status").isin(*INDIGENOUS_STATUSES), F.lit(False)
        ),
        "state": normalize_code("state"),
        "postcode": F.trim("postcode"),
        "address_line1": F.trim("address_line1"),
        "suburb": tidy_name("suburb"),
        "phone": F.trim("phone"),
        "email": F.lower(F.trim("email")),
        LOADED_AT: F.col(LOADED_AT),
        SOURCE_FILE: F.col(SOURCE_FILE),
    }


@cache
def provider_rules() -> Mapping[str, Column]:
    """Return the cleansing expression for each provider column."""
    return {
        "provider_id": F.col("provider_id"),
        "provider_number": normalize_code("provider_number"),
        "provider_type": tidy_name("provider_type"),
        "practice_name": tidy_name("practice_name"),
        "provider_first_name": tidy_name("provider_first_name"),
        "provider_last_name": tidy_name("provider_last_name"),
        "provider_full_name": full_name("provider_first_name", "provider_last_name"),
        "state": normalize_code("state"),
        "postcode": F.trim("postcode"),
        "phone": F.trim("phone"),
        LOADED_AT: F.col(LOADED_AT),
        SOURCE_FILE: F.col(SOURCE_FILE),
    }


@cache
def dose_rules() -> Mapping[str, Column]:
    """Return the cleansing expression for each dose column, to apply to the output of ``dose_reports``."""
    administration_date = F.col("__given_on")
    reporting_date = parse_date("reporting_date")
    rules = {
        "vaccination_id": F.col("vaccination_id"),
        "patient_id": F.col("patient_id"),
        "provider_id": F.col("provider_id"),
        "vaccine_brand": tidy_name("vaccine_brand"),
        "antigen": F.trim("__sent_antigen"),
        "dose_number": parse_whole_number("__sent_dose_number"),
        "batch_number": normalize_code("batch_number"),
        "administration_date": administration_date,
        "admin_date_parse_failed": administration_date.isNull(),
        "reporting_date": reporting_date,
        "reporting_lag_days": F.datediff(reporting_date, administration_date).cast(
            "bigint"
        ),
        "administration_site": tidy_name("administration_site"),
        "route": tidy_name("route"),
        "nip_funded": normalize_code("nip_funded"),
        "school_program": normalize_code("school_program"),
        "vial_serial_number": blank_to_null("vial_serial_number"),
        LOADED_AT: F.col(LOADED_AT),
        SOURCE_FILE: F.col(SOURCE_FILE),
        **raw_value_columns(VACCINATION_FEED),
        **{column: F.col(column) for column in DOSE_KEY},
    }
    return rules | {
        f"__sent_{name}": F.nullif(name, rules[name].cast("string"))
        for name in _RARELY_MODIFIED_FIELDS
    }


def current_patient_rules() -> Mapping[str, Column]:
    return {**patient_rules(), **raw_value_columns(PATIENT_FEED)}


def raw_value_columns(feed: Feed) -> dict[str, Column]:
    """Return internal columns that preserve raw values for breaking ties with late-arriving records."""
    return {
        f"__sent_{name}": F.col(name)
        for name in feed.fields
        if name not in _PASSTHROUGH_COLUMNS
    }


def restore_raw_rows(cleansed: DataFrame, feed: Feed) -> DataFrame:
    """Reconstruct raw rows from cleansed rows that include their ``raw_value_columns``."""

    def raw_value(name: str) -> Column:
        stored_value = F.col(name if name in _PASSTHROUGH_COLUMNS else f"__sent_{name}")
        return (
            F.coalesce(stored_value, F.col(name).cast("string"))
            if name in _RARELY_MODIFIED_FIELDS
            else stored_value
        )

    return cleansed.select(*[raw_value(name).alias(name) for name in feed.schema.names])


def cleansed_columns(
    rules: Mapping[str, Column], columns: Sequence[str] = ()
) -> list[Column]:
    """Build a select list for the given cleansed columns, or for all of them by default."""
    return [rules[column].alias(column) for column in columns or rules]


def dedup_ordering(feed: Feed, required_columns: Sequence[str] = ()) -> list[Column]:
    """Return the deduplication sort order: latest load first, then raw values ascending in column order.

    If ``required_columns`` is given, the ordering stops at the last raw field those cleansed columns depend on.
    Rows that are still tied produce the same output, so the remaining fields need not be read or shuffled.
    """
    return [
        F.desc(LOADED_AT),
        *map(F.asc_nulls_last, _tie_breakers(feed, required_columns)),
    ]


def _tie_breakers(feed: Feed, required_columns: Sequence[str]) -> list[str]:
    fields = [*feed.fields, SOURCE_FILE]
    if required_columns:
        source_fields = {
            _LAST_RAW_FIELD.get(column, column) for column in required_columns
        } - {LOADED_AT}
        fields = fields[
            : max((fields.index(field) + 1 for field in source_fields), default=0)
        ]
    return [field for field in fields if field not in _VERSION_INVARIANT_FIELDS]


def patient_records(raw_patients: DataFrame) -> DataFrame:
    """Return the raw patient rows with a non-null id."""
    return raw_patients.filter(F.col("patient_id").isNotNull())


def has_required_ids() -> Column:
    """Return whether a raw dose report has both required ids. A report missing either never supersedes another."""
    return F.col("vaccination_id").isNotNull() & F.col("patient_id").isNotNull()


def dose_reports(raw_vaccinations: DataFrame) -> DataFrame:
    """Filter raw dose reports to those with the required ids and add the ``DOSE_KEY`` columns."""
    return raw_vaccinations.filter(has_required_ids()).select(
        "*",
        F.col("antigen").alias("__sent_antigen"),
        F.col("dose_number").alias("__sent_dose_number"),
        # Exploding a single-element array leaves the rows unchanged but stops Spark from reparsing the date per filter.
        F.explode(F.array(parse_date("administration_date"))).alias("__given_on"),
    )


def patients(raw_patients: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Cleanse the patient records with a non-null id, without deduplicating."""
    return patient_records(raw_patients).select(
        cleansed_columns(patient_rules(), columns)
    )


def current_patients(raw_patients: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the latest cleansed record for each patient. Fields are not merged across versions."""
    latest = keep_first(
        patient_records(raw_patients),
        ["patient_id"],
        dedup_ordering(PATIENT_FEED, columns),
    )
    return latest.select(cleansed_columns(current_patient_rules(), columns))


def providers(raw_providers: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Cleanse the provider records with a non-null id, without deduplicating."""
    return raw_providers.filter(F.col("provider_id").isNotNull()).select(
        cleansed_columns(provider_rules(), columns)
    )


def current_providers(
    raw_providers: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest cleansed record for each provider. Fields are not merged across versions."""
    return providers(
        keep_first(
            raw_providers, ["provider_id"], dedup_ordering(PROVIDER_FEED, columns)
        ),
        columns,
    )


def vaccinations(raw_vaccinations: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the latest report for each dose, cleansed and typed. Full-width reports are packed for the shuffle."""
    reports = dose_reports(raw_vaccinations)
    non_key_columns = [
        column
        for column in columns
        if column not in _DOSE_KEY_DEPENDENT_COLUMNS and column not in DOSE_KEY
    ]
    fields = _tie_breakers(VACCINATION_FEED, non_key_columns)
    if columns and not non_key_columns:
        latest = reports.select(*DOSE_KEY).distinct()
    elif VACCINATION_FEED.fields[-1] in fields:
        packed_reports = reports.select(
            *DOSE_KEY, LOADED_AT, pack_columns(fields).alias("report")
        )
        latest_packed = keep_first_in_key_order(
            packed_reports, DOSE_KEY[::-1], [F.desc(LOADED_AT), "report"]
        )
        latest = unpack_columns(latest_packed, "report", reports.select(fields).schema)
    else:
        latest = keep_first(
            reports, DOSE_KEY, dedup_ordering(VACCINATION_FEED, non_key_columns)
        )
    return latest.select(cleansed_columns(dose_rules(), columns))


def select_event_details(
    records: DataFrame, column_mapping: Mapping[str, str], *extra_columns: Column | str
) -> DataFrame:
    """Select ``extra_columns`` plus patient or provider columns aliased to their event table names."""
    return records.select(
        *extra_columns,
        *[F.col(source).alias(name) for name, source in column_mapping.items()],
    )


def join_details(
    doses: DataFrame, patient_details: DataFrame, provider_details: DataFrame
) -> DataFrame:
    """Join each dose to all matching provider and patient rows.

    Both dimensions grow with the register, so neither is forced to broadcast. Patients are joined last because
    most downstream reports group by patient.
    """
    return skew_join(
        skew_join(doses, provider_details, "provider_id"), patient_details, "patient_id"
    )


def join_full_doses(
    doses: DataFrame,
    patient_details: DataFrame,
    provider_details: DataFrame,
    *,
    few_providers: bool,
) -> DataFrame:
    """Join full-width dated doses like ``join_details``. With ``few_providers``, broadcast-join providers after the shuffle.

    To reduce shuffle size, dose columns are packed, and derivable dates are dropped and recomputed after the join.
    """
    admin_date = F.col("administration_date")
    derived = {
        "reporting_date": F.date_add(
            admin_date, F.col("reporting_lag_days").cast("int")
        ),
        "__given_on": admin_date,
    }
    leading_columns = doses.drop(
        "patient_id", "provider_id", *derived, *_TRAILING_PACKED_COLUMNS
    ).columns
    packed_schema = doses.select(*leading_columns, *_TRAILING_PACKED_COLUMNS).schema
    packed_doses = doses.select(
        "patient_id", "provider_id", pack_columns(packed_schema.names).alias("dose")
    )
    if few_providers:
        joined = skew_join(packed_doses, patient_details, "patient_id").join(
            F.broadcast(provider_details), "provider_id"
        )
    else:
        joined = join_details(packed_doses, patient_details, provider_details)
    return unpack_columns(joined, "dose", packed_schema).withColumns(derived)


def select_all_event_details(
    records: DataFrame, entity: str, *extra_columns: Column
) -> DataFrame:
    """Select all patient or provider columns the event table needs, including the join key and load hash."""
    mapping = {"patient": EVENT_PATIENT_COLUMNS, "provider": EVENT_PROVIDER_COLUMNS}[
        entity
    ]
    return select_event_details(
        records,
        mapping,
        f"{entity}_id",
        F.xxhash64(*LOAD_KEY).alias(f"__{entity}_load"),
        *extra_columns,
    )


def vaccination_events(
    doses: DataFrame, patient_rows: DataFrame, provider_rows: DataFrame
) -> DataFrame:
    """Build the fact table. Undated or unmatched doses are dropped; duplicate patient or provider ids fan out."""
    key_columns = EVENT_KEY[1:] if DOSE_KEY[-1] in doses.columns else ()
    dated = doses.filter(F.col("administration_date").isNotNull())
    dated = dated.select(
        *EVENT_DOSE_COLUMNS, *[column for column in key_columns if column in DOSE_KEY]
    )
    details = select_all_event_details(
        patient_rows, "patient"
    ), select_all_event_details(provider_rows, "provider")
    return join_full_doses(
        dated, *details, few_providers=is_broadcastable(provider_rows)
    ).select(*EVENT_COLUMNS, *key_columns)
