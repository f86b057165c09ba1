"""Data quality audits of the feeds: dropped, duplicate and invalid records."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.text import is_non_empty, normalize_code
from doseledger.functions.weights import WEIGHT_COLUMN, weighted_count
from doseledger.operators.joins import skew_join
from doseledger.operators.partitioning import spread
from doseledger.plans import silver
from doseledger.plans.register import Register
from doseledger.schemas import FEEDS, LOADED_AT, Feed
from doseledger.session import set_aside, small_tasks

_REJECTION_REASONS = ("bad_date", "unknown_patient", "unknown_provider")
_DOSE_KEY = (
    "vaccination_id",
    "patient_id",
    "provider_id",
    "antigen",
    "dose_number",
    "administration_date",
)


def _with_rejection_flags(register: Register, doses: DataFrame) -> DataFrame:
    """Add a flag for each reason a dose is excluded from the event table, and the number of events it produces."""
    for entity in ("provider", "patient"):
        doses = skew_join(doses, register.record_counts(entity), f"{entity}_id", "left")
    return doses.withColumns(
        {
            "bad_date": F.isnull("administration_date"),
            "unknown_patient": F.isnull("patient_records"),
            "unknown_provider": F.isnull("provider_records"),
            "events": F.when(
                F.isnotnull("administration_date"),
                F.col("patient_records") * F.col("provider_records"),
            ),
        }
    )


def unmatched_vaccinations(register: Register) -> DataFrame:
    """Return the cleansed doses that produce no event, with all their rejection reasons."""
    doses = _with_rejection_flags(register, register.doses(*_DOSE_KEY, LOADED_AT))
    return doses.filter(F.isnull("events")).select(
        *_DOSE_KEY, LOADED_AT, *_REJECTION_REASONS
    )


def vaccination_reconciliation(register: Register) -> DataFrame:
    """Count each load's dose reports by outcome. A report counts under the first outcome that applies."""
    raw_counts = register.raw_vaccinations.groupBy(LOADED_AT).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~silver.has_required_ids()).alias("missing_id"),
    )
    doses = _with_rejection_flags(
        register,
        register.doses("patient_id", "provider_id", "administration_date", LOADED_AT),
    )
    outcomes = [*_REJECTION_REASONS, "accepted"]
    outcome = F.coalesce(
        *[F.when(F.col(reason), reason) for reason in _REJECTION_REASONS],
        F.lit("accepted"),
    )
    cleansed_counts = doses.groupBy(LOADED_AT).agg(
        F.count("*").alias("kept"),
        *[F.count_if(outcome == name).alias(name) for name in outcomes],
        F.sum("events").alias("event_rows"),
    )
    superseded = (F.col("raw_rows") - F.col("missing_id") - F.col("kept")).alias(
        "superseded"
    )
    loads = raw_counts.join(cleansed_counts, LOADED_AT, "left").fillna(0)
    return loads.select(
        LOADED_AT, "raw_rows", "missing_id", superseded, *outcomes, "event_rows"
    )


def duplicate_audit(register: Register) -> DataFrame:
    """Return the doses reported more than once, showing which report is kept and whether the versions conflict.

    Conflicts are detected by comparing min and max values, which allows partial aggregation before the shuffle.
    """
    compared = {
        "provider": F.col("provider_id"),
        "funding": normalize_code("nip_funded"),
    }
    # Encode null as a sentinel so that min and max treat it as a distinct value instead of skipping it.
    compared = {
        name: F.coalesce(F.concat(F.lit("="), value), F.lit("null"))
        for name, value in compared.items()
    }
    per_load = (
        silver.dose_reports(register.raw_vaccinations)
        .groupBy(*silver.DOSE_KEY, LOADED_AT)
        .agg(
            F.count("*").alias("versions"),
            F.min("vaccination_id").alias("vaccination_id"),
            *[F.min(value).alias(f"least_{name}") for name, value in compared.items()],
            *[
                F.max(value).alias(f"greatest_{name}")
                for name, value in compared.items()
            ],
        )
    )
    per_dose = per_load.groupBy(*silver.DOSE_KEY).agg(
        F.sum("versions").alias("versions"),
        F.count("*").alias("loads"),
        F.min(LOADED_AT).alias("first_loaded_at"),
        F.max(LOADED_AT).alias("last_loaded_at"),
        F.max_by("vaccination_id", LOADED_AT).alias("kept_vaccination_id"),
        *[
            (F.min(f"least_{name}") != F.max(f"greatest_{name}")).alias(
                f"{name}_differs"
            )
            for name in compared
        ],
    )
    key_renames = dict(
        zip(
            silver.DOSE_KEY,
            ["patient_id", "antigen", "dose_number", "administration_date"],
        )
    )
    return per_dose.filter(F.col("versions") > 1).withColumnsRenamed(key_renames)


def repeated_dimension_ids(register: Register) -> DataFrame:
    """Return duplicate patient and provider ids, with the number of extra events each causes through join fan-out."""
    patients = register.patients("patient_id", "state").withColumn(
        "entity", F.lit("patient")
    )
    providers = register.providers("provider_id", "state").withColumn(
        "entity", F.lit("provider")
    )
    duplicate_ids = (
        patients.union(providers)
        .withColumnRenamed("patient_id", "entity_id")
        .groupBy("entity", "entity_id")
        .agg(F.count("*").alias("versions"), F.count_distinct("state").alias("states"))
        .filter(F.col("versions") > 1)
    )
    fan_out_counts = (
        register.weighted_events("patient_id", "provider_id")
        .filter(F.col(WEIGHT_COLUMN) > 1)
        .selectExpr(
            "stack(2, 'patient', patient_id, 'provider', provider_id) AS (entity, entity_id)",
            WEIGHT_COLUMN,
        )
        .groupBy("entity", "entity_id")
        .agg(weighted_count().alias("event_rows"))
    )
    with_counts = duplicate_ids.join(
        fan_out_counts, ["entity", "entity_id"], "left"
    ).fillna(0)
    return with_counts.withColumn(
        "surplus_event_rows", F.expr("event_rows - event_rows div versions")
    )


def near_duplicate_doses(register: Register, max_gap_days: int = 3) -> DataFrame:
    """Find runs of doses for the same patient and antigen, with at most ``max_gap_days`` between consecutive doses.

    The window runs over distinct days, so a placeholder id contributes one row per day regardless of its dose count.
    """
    series_key = ["patient_id", "antigen"]
    doses = (
        register.doses(*series_key, "administration_date", "provider_id")
        .filter(F.isnotnull("administration_date") & is_non_empty("antigen"))
        .withColumn("antigen", F.upper("antigen"))
        .withColumnRenamed("administration_date", "day")
    )
    window = Window.partitionBy(*series_key).orderBy("day")
    run_days = (
        doses.groupBy(*series_key, "day")
        .count()
        .withColumns(
            {
                "follows": F.datediff("day", F.lag("day").over(window)) <= max_gap_days,
                "is_followed": F.datediff(F.lead("day").over(window), "day")
                <= max_gap_days,
            }
        )
        .filter("count > 1 OR follows OR is_followed")
        .select(
            *series_key,
            "day",
            F.max(F.expr("if(follows, NULL, day)")).over(window).alias("first_date"),
        )
    )
    return (
        skew_join(doses, run_days, [*series_key, "day"])
        .groupBy(*series_key, "first_date")
        .agg(
            F.max("day").alias("last_date"),
            F.count("*").alias("doses"),
            F.count_distinct("provider_id").alias("providers"),
        )
    )


def dose_validation(register: Register) -> DataFrame:
    """Return one row per cleansed dose and violated rule. A rule that evaluates to null is not a violation."""
    output_cols = [*_DOSE_KEY, "reporting_date", "vial_serial_number"]
    with small_tasks(register.raw_vaccinations.sparkSession):
        return set_aside(
            _find_rule_violations(
                register, set_aside(register.doses(*output_cols), "doses")
            ),
            "broken-rules",
        )


def _find_rule_violations(register: Register, doses: DataFrame) -> DataFrame:
    rules = {
        "bad_dose_number": F.isnull("dose_number") | (F.col("dose_number") < 1),
        "reported_before_given": F.col("reporting_date") < F.col("administration_date"),
        "given_before_birth": F.col("administration_date") < F.col("date_of_birth"),
    }
    violated_rules = F.array(
        *[F.when(is_violated, rule) for rule, is_violated in rules.items()]
    )
    with_dob = skew_join(
        doses,
        register.current_patients("patient_id", "date_of_birth"),
        "patient_id",
        "left",
    )
    row_violations = with_dob.select(
        F.explode(violated_rules).alias("rule"), *doses.columns
    ).dropna(subset="rule")

    with_serial = doses.dropna(subset="vial_serial_number")
    shared_vials = (
        with_serial.groupBy("vial_serial_number")
        .agg((F.min("patient_id") != F.max("patient_id")).alias("shared"))
        .filter("shared")
    )
    serial_violations = skew_join(
        with_serial, shared_vials, "vial_serial_number", "left_semi"
    )
    return row_violations.unionByName(
        serial_violations.withColumn("rule", F.lit("serial_reused"))
    )


def raw_column_profile(register: Register) -> DataFrame:
    """Profile every source column in one pass: null, blank, padded and exact distinct counts, and maximum length."""

    def unpivot_feed(feed: Feed) -> DataFrame:
        raw = spread(register.raw(feed)).withColumn(WEIGHT_COLUMN, F.lit(1))
        # Add a zero-weight row so that the columns of an empty table still appear in the profile.
        placeholder = raw.sparkSession.range(1, numPartitions=1).select(
            F.lit(0).alias(WEIGHT_COLUMN)
        )
        df = raw.unionByName(placeholder, allowMissingColumns=True).withColumn(
            "table_name", F.lit(feed.raw_name)
        )
        return df.unpivot(
            ["table_name", WEIGHT_COLUMN], list(feed.fields), "column_name", "value"
        )

    value_counts = (
        reduce(DataFrame.union, [unpivot_feed(feed) for feed in FEEDS])
        .groupBy("table_name", "column_name", "value")
        .agg(weighted_count().alias(WEIGHT_COLUMN))
    )
    trimmed = F.trim("value")
    profile = value_counts.groupBy("table_name", "column_name").agg(
        weighted_count().alias("row_count"),
        weighted_count(F.isnull("value")).alias("null_count"),
        weighted_count(trimmed == "").alias("blank_count"),
        weighted_count((trimmed != "") & (trimmed != F.col("value"))).alias(
            "padded_count"
        ),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).cast("bigint").alias("max_length"),
    )
    with small_tasks(profile.sparkSession):
        return set_aside(profile, "profile")
