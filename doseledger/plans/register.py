"""Access to the three raw tables, with derived tables exposed as lazy views that read only the requested columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseledger import schemas
from doseledger.functions.dates import timestamp_ntz_literal
from doseledger.functions.weights import WEIGHT_COLUMN, with_row_weights
from doseledger.operators.joins import skew_join
from doseledger.plans import gold, silver
from doseledger.schemas import FEEDS, LOADED_AT, PATIENT_FEED, Feed
from doseledger.sources.tables import Snapshot, Warehouse, drop_internal_columns


def raw_path(folder: str, feed: Feed) -> str:
    """Return the path of a feed's raw Parquet table under ``folder``."""
    return f"{folder.rstrip('/')}/{feed.raw_name}.parquet"


@dataclass(frozen=True)
class Register:
    """The raw rows of the three feeds. Methods that take column names return those columns, or all by default."""

    raw_patients: DataFrame
    raw_providers: DataFrame
    raw_vaccinations: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Register:
        """Read the warehouse in ``folder``, falling back to its three ``raw_<feed>.parquet`` tables.

        If the warehouse's derived tables are up to date, they are read instead of recomputed.
        """
        warehouse = Warehouse(spark, folder)
        if warehouse.is_up_to_date():
            return StoredRegister.of(warehouse.complete_state())
        if PATIENT_FEED.table in warehouse:
            return cls.from_warehouse(warehouse)
        return cls(
            *[
                spark.read.schema(feed.schema).parquet(raw_path(folder, feed))
                for feed in FEEDS
            ]
        )

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Register:
        """Read the current snapshot of each raw table; later loads do not affect the result."""
        return cls(*[warehouse.read(feed.table) for feed in FEEDS])

    def raw(self, feed: Feed) -> DataFrame:
        return getattr(self, feed.raw_name)

    def loaded_before(self, cutoff: datetime) -> Register:
        """Return a point-in-time register of the rows loaded before ``cutoff``."""
        return Register(
            *[
                self.raw(feed).filter(F.col(LOADED_AT) < timestamp_ntz_literal(cutoff))
                for feed in FEEDS
            ]
        )

    def loaded_since(self, cutoff: datetime) -> Register:
        """Return a register of the rows loaded at or after ``cutoff``."""
        return Register(
            *[
                self.raw(feed).filter(F.col(LOADED_AT) >= timestamp_ntz_literal(cutoff))
                for feed in FEEDS
            ]
        )

    def latest_load(self, feeds: Sequence[Feed] = FEEDS) -> datetime | None:
        """Return the latest load timestamp across ``feeds``, or None if they are all empty."""
        return self._load_times(feeds).agg(F.max(LOADED_AT)).first()[0]

    def in_load_order(self, num_batches: int) -> list[Register]:
        """Split the rows by load time into consecutive batches of roughly equal size, never splitting a load."""
        boundaries = F.percentile_approx(
            LOADED_AT, [i / num_batches for i in range(1, num_batches)]
        )
        batches, remaining = [], self
        for cutoff in (
            self._load_times(FEEDS).agg(boundaries).toArrow()[0][0].as_py() or []
        ):
            batches.append(remaining.loaded_before(cutoff))
            remaining = remaining.loaded_since(cutoff)
        return [*batches, remaining]

    def _load_times(self, feeds: Sequence[Feed]) -> DataFrame:
        return reduce(
            DataFrame.union, [self.raw(feed).select(LOADED_AT) for feed in feeds]
        )

    def patients(self, *columns: str) -> DataFrame:
        """Return all cleansed patient records."""
        return silver.patients(self.raw_patients, columns)

    def current_patients(self, *columns: str) -> DataFrame:
        """Return the latest cleansed record for each patient."""
        return drop_internal_columns(
            silver.current_patients(self.raw_patients, columns)
        )

    def providers(self, *columns: str) -> DataFrame:
        """Return all cleansed provider records."""
        return silver.providers(self.raw_providers, columns)

    def current_providers(self, *columns: str) -> DataFrame:
        """Return the latest cleansed record for each provider."""
        return silver.current_providers(self.raw_providers, columns)

    def doses(self, *columns: str) -> DataFrame:
        """Return the latest cleansed record for each dose."""
        return drop_internal_columns(
            silver.vaccinations(self.raw_vaccinations, columns)
        )

    def dated_doses(self, *columns: str) -> DataFrame:
        """The ``administration_date`` and the named columns of the doses that have one."""
        doses = self.doses(*dict.fromkeys(["administration_date", *columns]))
        return doses.dropna(subset="administration_date")

    def attributed_doses(self, *columns: str) -> DataFrame:
        """Return dated doses that match a provider, weighted by that provider's record count in ``copies``.

        These are the events produced for each matching patient record. Reports that aggregate to one row per
        patient start from this view and join the patients afterwards.
        """
        attributed = skew_join(
            self.dated_doses("provider_id", *columns),
            self.record_counts("provider"),
            "provider_id",
        )
        return attributed.select(
            *columns, F.col("provider_records").alias(WEIGHT_COLUMN)
        )

    def record_counts(self, entity: str, details: Sequence[str] = ()) -> DataFrame:
        """Count ``<entity>_records`` by patient or provider id and any of that entity's event columns in ``details``."""
        view, column_map = {
            "patient": (self.patients, silver.EVENT_PATIENT_COLUMNS),
            "provider": (self.providers, silver.EVENT_PROVIDER_COLUMNS),
        }[entity]
        key = f"{entity}_id"
        selected = {
            name: source for name, source in column_map.items() if name in details
        }
        records = silver.select_event_details(
            view(key, *selected.values()), selected, key
        )
        return records.groupBy(key, *selected).agg(
            F.count("*").alias(f"{entity}_records")
        )

    def events(self) -> DataFrame:
        """Return the full event table, with one row per event."""
        return silver.vaccination_events(
            self.doses(*silver.EVENT_DOSE_COLUMNS), self.patients(), self.providers()
        )

    def weighted_events(self, *columns: str) -> DataFrame:
        """Return the requested event columns, with the number of events each row represents in ``copies``.

        Patient and provider records are pre-aggregated on those columns to avoid join fan-out, so a record yields
        one row per dose however often it is duplicated. Doses are also pre-aggregated when only their patient and
        provider ids are needed.
        """
        join_keys = ["patient_id", "provider_id"]
        fact_cols = [
            column
            for column in columns
            if column in silver.EVENT_DOSE_COLUMNS and column not in join_keys
        ]
        doses = self.dated_doses(*join_keys, *fact_cols)
        doses = (
            with_row_weights(doses)
            if fact_cols
            else doses.groupBy(*join_keys).agg(F.count("*").alias(WEIGHT_COLUMN))
        )
        patients = self.record_counts("patient", columns)
        providers = self.record_counts("provider", columns)
        events = silver.join_details(doses, patients, providers)
        return events.select(
            *columns,
            F.expr(
                f"{WEIGHT_COLUMN} * patient_records * provider_records AS {WEIGHT_COLUMN}"
            ),
        )

    def patient_totals(self) -> DataFrame:
        """Compute ``gold.patient_totals`` for the events, pre-aggregating doses before the patient join."""
        per_record = gold.patient_totals(
            self.attributed_doses("patient_id", "antigen", "administration_date")
        )
        matched = per_record.join(self.record_counts("patient"), "patient_id")
        return matched.withColumn(
            "events", F.col("events") * F.col("patient_records")
        ).drop("patient_records")

    def coverage(self) -> DataFrame:
        """Return the ``gold.coverage_by_state`` table."""
        patients = self.patients("patient_id", *gold.COVERAGE_KEY)
        return gold.with_coverage_rates(
            gold.coverage_counts(self.patient_totals(), patients)
        )

    def trends(self) -> DataFrame:
        """Return the ``gold.monthly_vaccination_trends`` table."""
        events = self.weighted_events(*gold.DOSE_FACT_COLUMNS, "patient_state")
        return drop_internal_columns(gold.monthly_vaccination_trends(events))

    def performance(self) -> DataFrame:
        """Return the ``gold.provider_performance`` table, pre-aggregating doses before the provider join."""
        doses = skew_join(
            self.dated_doses(*gold.DOSE_FACT_COLUMNS),
            self.record_counts("patient"),
            "patient_id",
        )
        per_record = gold.performance_counts(
            doses.withColumnRenamed("patient_records", WEIGHT_COLUMN), ["provider_id"]
        )
        providers = self.record_counts(
            "provider", ["practice_name", "provider_type", "provider_state"]
        )
        weighted_metrics = {
            name: F.col(name) * F.col("provider_records")
            for name in gold.performance_sums()
        }
        counts = skew_join(providers, per_record, "provider_id").withColumns(
            weighted_metrics
        )
        return drop_internal_columns(
            gold.with_performance_rates(
                counts.withColumnRenamed("provider_state", "state")
            )
        )

    def quality(self) -> DataFrame:
        """Return the ``gold.data_quality_summary`` table."""
        patients = self.patients(
            "first_name", "last_name", "medicare_number", "dob_parse_failed"
        )
        return gold.data_quality_summary(
            patients, self.doses("admin_date_parse_failed")
        )

    def milestones(self) -> DataFrame:
        """Return the ``gold.childhood_coverage_milestones`` table."""
        patients = self.patients("patient_id", *gold.COVERAGE_KEY, "date_of_birth")
        return gold.with_milestone_rates(
            gold.milestone_counts(self.patient_totals(), patients)
        )

    def derived_tables(self) -> dict[str, DataFrame]:
        """Return the nine derived tables, keyed by name."""
        views = [self.patients, self.providers, self.doses, self.events]
        views += [
            self.coverage,
            self.trends,
            self.performance,
            self.quality,
            self.milestones,
        ]
        return {
            name: view()
            for name, view in zip(schemas.DERIVED_TABLES, views, strict=True)
        }


@dataclass(frozen=True)
class StoredRegister(Register):
    """A register that reads materialised derived tables from ``state``, one complete set of warehouse snapshots."""

    state: Mapping[str, Snapshot]

    @classmethod
    def of(cls, state: Mapping[str, Snapshot]) -> StoredRegister:
        return cls(*[state[feed.table].read() for feed in FEEDS], state)

    def _stored(self, table_name: str, columns: Sequence[str] = ()) -> DataFrame:
        return self.state[table_name].read().select(*columns or "*")

    def patients(self, *columns: str) -> DataFrame:
        return self._stored(schemas.PATIENTS, columns)

    def providers(self, *columns: str) -> DataFrame:
        return self._stored(schemas.PROVIDERS, columns)

    def doses(self, *columns: str) -> DataFrame:
        return self._stored(schemas.VACCINATIONS, columns)

    def events(self) -> DataFrame:
        return self._stored(schemas.EVENTS)

    def weighted_events(self, *columns: str) -> DataFrame:
        return self._stored(schemas.EVENTS).select(
            *columns, F.lit(1).cast("bigint").alias(WEIGHT_COLUMN)
        )

    def patient_totals(self) -> DataFrame:
        return gold.patient_totals(self.events())

    def coverage(self) -> DataFrame:
        return self._stored(schemas.COVERAGE)

    def trends(self) -> DataFrame:
        return self._stored(schemas.TRENDS)

    def performance(self) -> DataFrame:
        return self._stored(schemas.PERFORMANCE)

    def quality(self) -> DataFrame:
        return self._stored(schemas.QUALITY)

    def milestones(self) -> DataFrame:
        return self._stored(schemas.MILESTONES)
