"""Data quality feedback for upstream sources: repairable ids, unparseable dates and loads with high failure rates."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.parsing import parse_date
from doseledger.functions.ratios import percentage
from doseledger.functions.text import normalize_code
from doseledger.operators.joins import skew_join
from doseledger.plans.register import Register
from doseledger.schemas import FEEDS, LOADED_AT, PATIENT_FEED, VACCINATION_FEED, Feed

_DATE_FIELDS = {
    PATIENT_FEED: ["date_of_birth"],
    VACCINATION_FEED: ["administration_date", "reporting_date"],
}


def id_repairs(register: Register) -> DataFrame:
    """Return the unknown ids on doses that match exactly one known id after trimming and normalizing case."""
    reported_ids = register.doses("patient_id", "provider_id").selectExpr(
        "stack(2, 'patient', patient_id, 'provider', provider_id) AS (entity, id)",
        "false AS is_known",
    )
    patients = register.patients("patient_id").selectExpr(
        "'patient'", "patient_id", "true"
    )
    providers = register.providers("provider_id").selectExpr(
        "'provider'", "provider_id", "true"
    )
    known_ids = patients.union(providers).toDF(*reported_ids.columns)
    unknown_ids = (
        reported_ids.union(known_ids)
        .groupBy("entity", "id")
        .agg(F.count("*").alias("doses"), F.bool_or("is_known").alias("is_known"))
        .filter(~F.col("is_known"))
        .withColumn("tidied", normalize_code("id"))
    )
    unambiguous_ids = (
        known_ids.groupBy("entity", normalize_code("id").alias("tidied"))
        .agg(F.min("id").alias("known_id"), F.max("id").alias("greatest_id"))
        .filter("known_id = greatest_id")
    )
    repairs = skew_join(unknown_ids, unambiguous_ids, ["entity", "tidied"])
    return repairs.select("entity", F.col("id").alias("sent_id"), "known_id", "doses")


def unreadable_date_formats(register: Register) -> DataFrame:
    """Count unparseable dates by format pattern (9 for a digit, A for a word), with first and last load times."""
    per_feed = [
        register.raw(feed).unpivot(LOADED_AT, fields, "column_name", "value")
        for feed, fields in _DATE_FIELDS.items()
    ]
    pattern = F.regexp_replace(
        F.regexp_replace(F.trim("value"), "[0-9]", "9"), r"\p{L}+", "A"
    )
    return (
        reduce(DataFrame.union, per_feed)
        .filter(F.isnotnull("value") & parse_date("value").isNull())
        .groupBy("column_name", pattern.alias("shape"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(LOADED_AT).alias("first_loaded_at"),
            F.max(LOADED_AT).alias("last_loaded_at"),
        )
    )


def load_quality(
    register: Register, z_threshold: float = 4.0, min_failures: int = 5
) -> DataFrame:
    """Count missing ids and unparseable dates per load day, compared with the baseline rate over all earlier days.

    A day is flagged if it has at least ``min_failures`` failures and is more than ``z_threshold`` binomial standard
    deviations above the baseline. The window runs over daily aggregates, not raw rows.
    """

    def count_daily_failures(feed: Feed) -> DataFrame:
        checked_cols = {
            field: F.col(field) for field in feed.fields if field.endswith("_id")
        }
        checked_cols |= {
            field: parse_date(field) for field in _DATE_FIELDS.get(feed, [])
        }
        failure_counts = [
            F.count_if(value.isNull()).alias(field)
            for field, value in checked_cols.items()
        ]
        return (
            register.raw(feed)
            .groupBy(
                F.lit(feed.raw_name).alias("table_name"),
                F.col(LOADED_AT).cast("date").alias("load_day"),
            )
            .agg(F.count("*").alias("row_count"), *failure_counts)
            .unpivot(
                ["table_name", "load_day", "row_count"],
                list(checked_cols),
                "column_name",
                "failures",
            )
        )

    window = Window.partitionBy("table_name", "column_name").orderBy("load_day")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    baseline_rate = F.col("earlier_failures") / F.col("earlier_rows")
    expected = baseline_rate * F.col("row_count")
    is_anomaly = F.col("failures") > expected + z_threshold * F.sqrt(
        expected * (1 - baseline_rate)
    )
    return (
        reduce(DataFrame.union, [count_daily_failures(feed) for feed in FEEDS])
        .withColumn("earlier_failures", F.sum("failures").over(preceding_window))
        .withColumn("earlier_rows", F.sum("row_count").over(preceding_window))
        .select(
            "table_name",
            "column_name",
            "load_day",
            "row_count",
            "failures",
            percentage("failures", "row_count").alias("failure_pct"),
            percentage("earlier_failures", "earlier_rows").alias("usual_pct"),
            F.coalesce(
                is_anomaly & (F.col("failures") >= min_failures), F.lit(False)
            ).alias("is_alert"),
        )
    )
