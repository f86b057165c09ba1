"""Schemas of the three source feeds and the names of the tables derived from them."""

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

LOADED_AT = "_loaded_at"
SOURCE_FILE = "_source_file"

# Raw rows, and the patient and provider records derived from them, are deleted one whole file load at a time.
LOAD_KEY = (SOURCE_FILE, LOADED_AT)


@dataclass(frozen=True)
class Feed:
    """A CSV source feed. A file belongs to every feed whose name appears in the file name."""

    name: str
    fields: tuple[str, ...]

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def table(self) -> str:
        return f"bronze.{self.raw_name}"

    @property
    def schema(self) -> StructType:
        """The raw table schema: all source fields as strings, then the load time and source file audit columns."""
        source_fields = [StructField(field, StringType()) for field in self.fields]
        audit_fields = [
            StructField(LOADED_AT, TimestampNTZType()),
            StructField(SOURCE_FILE, StringType()),
        ]
        return StructType(source_fields + audit_fields)


# The CSV fields of each feed, in file order.
PATIENT_FEED = Feed(
    "patients",
    (
        "patient_id",
        "medicare_number",
        "first_name",
        "last_name",
        "date_of_birth",
        "gender",
        "indigenous_status",
        "state",
        "postcode",
        "address_line1",
        "suburb",
        "phone",
        "email",
    ),
)
PROVIDER_FEED = Feed(
    "providers",
    (
        "provider_id",
        "provider_number",
        "provider_type",
        "practice_name",
        "provider_first_name",
        "provider_last_name",
        "state",
        "postcode",
        "phone",
    ),
)
VACCINATION_FEED = Feed(
    "vaccinations",
    (
        "vaccination_id",
        "patient_id",
        "provider_id",
        "vaccine_brand",
        "antigen",
        "dose_number",
        "batch_number",
        "administration_date",
        "reporting_date",
        "administration_site",
        "route",
        "nip_funded",
        "school_program",
        "vial_serial_number",
    ),
)
FEEDS = (PATIENT_FEED, PROVIDER_FEED, VACCINATION_FEED)

LANDING_LINES_SCHEMA = (
    "file_name string, line_no bigint, line string, landed_at timestamp_ntz"
)

PATIENTS = "silver.patients"
PROVIDERS = "silver.providers"
VACCINATIONS = "silver.vaccinations"
EVENTS = "silver.vaccination_events"
COVERAGE = "gold.coverage_by_state"
TRENDS = "gold.monthly_vaccination_trends"
PERFORMANCE = "gold.provider_performance"
QUALITY = "gold.data_quality_summary"
MILESTONES = "gold.childhood_coverage_milestones"
DERIVED_TABLES = (
    PATIENTS,
    PROVIDERS,
    VACCINATIONS,
    EVENTS,
    COVERAGE,
    TRENDS,
    PERFORMANCE,
    QUALITY,
    MILESTONES,
)
ALL_TABLES = (*[feed.table for feed in FEEDS], *DERIVED_TABLES)

CURRENT_PATIENTS = "silver.current_patients"
PROVIDER_COUNTS = "silver.provider_tallies"
REJECTED_LINES = "quarantine.rejected_lines"
HIDDEN_FILES = "quarantine.hidden_files"
LOADED_FILES = "audit.loaded_files"
REFRESH_LOG = "audit.refresh_log"
