"""Longitudinal patient reports: address history, dose history and dose series dropout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.ratios import percentage
from doseledger.operators.joins import skew_join
from doseledger.operators.ranking import keep_first
from doseledger.plans import silver
from doseledger.schemas import LOADED_AT, PATIENT_FEED
from doseledger.session import truncate_lineage

HISTORY_ENTRY = (
    "administration_date",
    "antigen",
    "dose_number",
    "vaccine_brand",
    "vaccination_id",
)


def address_history(raw_patients: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history, starting a new period when state or postcode changes between loads.

    Records are first deduplicated per patient and load, which bounds each window partition by the number of loads.
    """
    columns = ["patient_id", LOADED_AT, "state", "postcode"]
    deduplicated = keep_first(
        raw_patients,
        ["patient_id", LOADED_AT],
        silver.dedup_ordering(PATIENT_FEED, columns),
    )
    patient_window = Window.partitionBy("patient_id").orderBy("valid_from")
    address = F.struct("state", "postcode")
    return (
        silver.patients(deduplicated, columns)
        .withColumnRenamed(LOADED_AT, "valid_from")
        .withColumn("stayed", address.eqNullSafe(F.lag(address).over(patient_window)))
        .filter(~F.col("stayed"))
        .withColumn("valid_to", F.lead("valid_from").over(patient_window))
        .select(
            "patient_id",
            "valid_from",
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
            "state",
            "postcode",
        )
    )


def doses_by_residence(doses: DataFrame, address_periods: DataFrame) -> DataFrame:
    """Count doses by year and state of residence on the administration date.

    Doses that predate a patient's first address period are attributed to that period.

    This is a sort-based as-of join: address changes and dose dates are unioned, and the latest address is
    forward-filled. Doses are pre-aggregated by day, which bounds each window partition by days plus loads.
    """
    daily_doses = (
        doses.dropna(subset="administration_date")
        .groupBy("patient_id", F.col("administration_date").alias("day"))
        .agg(F.count("*").alias("doses"))
    )
    address_changes = address_periods.select(
        "patient_id",
        F.to_date("valid_from").alias("day"),
        "valid_from",
        F.struct("state").alias("home"),
    )
    patient_window = Window.partitionBy("patient_id").orderBy(
        "day", F.asc_nulls_last("valid_from")
    )
    running_window = patient_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = patient_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_residence = daily_doses.unionByName(
        address_changes, allowMissingColumns=True
    ).withColumns(
        {
            "then": F.coalesce(
                F.last("home", True).over(running_window),
                F.first("home", True).over(full_window),
            ),
            "now": F.last("home", True).over(full_window),
        }
    )
    return (
        with_residence.dropna(subset=["doses", "then"])
        .groupBy(
            F.year("day").cast("bigint").alias("year"),
            F.col("then.state").alias("state"),
        )
        .agg(
            F.sum("doses").alias("doses"),
            F.count_distinct("patient_id").alias("patients"),
            F.sum(
                F.when(F.col("then") != F.col("now"), F.col("doses")).otherwise(0)
            ).alias("doses_since_moved"),
        )
    )


def dose_history(patients: DataFrame, doses: DataFrame) -> DataFrame:
    """Return each current patient with all their dated doses in one sorted array.

    Doses with unmatched patient ids, especially placeholder ids, are dropped before the arrays are collected.
    Use ``dose_history_pages`` if a patient has too many doses to fit in one row.
    """
    entry = F.when(F.isnotnull("administration_date"), F.struct(*HISTORY_ENTRY))
    histories = (
        skew_join(doses, patients, "patient_id", "left_semi")
        .groupBy("patient_id")
        .agg(
            F.count("administration_date").alias("dated_doses"),
            F.count_if(F.isnull("administration_date")).alias("undated_doses"),
            F.sort_array(F.collect_list(entry)).alias("history"),
        )
    )
    return (
        patients.select("patient_id", "full_name", "date_of_birth")
        .join(histories, "patient_id", "left")
        .fillna(0, ["dated_doses", "undated_doses"])
        .withColumn("history", F.coalesce("history", F.array()))
    )


def dose_history_pages(
    patients: DataFrame, doses: DataFrame, page_size: int = 1000
) -> DataFrame:
    """Paginate each current patient's dated doses, so that no row or task holds an oversized history.

    Pages are numbered in date order and hold about ``page_size`` doses. Days that exceed this size are split into
    hash buckets. The window sorts only the buckets, never all the doses of one patient.
    """
    day_key = ["patient_id", "administration_date"]
    dated = skew_join(
        doses.dropna(subset="administration_date"), patients, "patient_id", "left_semi"
    )
    dated = truncate_lineage(dated.select("patient_id", *HISTORY_ENTRY))
    hot_days = dated.groupBy(*day_key).count().filter(F.col("count") > page_size)
    n_buckets = F.coalesce(F.ceil(F.col("count") / page_size), F.lit(1))
    bucketed = skew_join(dated, hot_days, day_key, "left").withColumn(
        "slice", F.pmod(F.xxhash64(*HISTORY_ENTRY), n_buckets)
    )
    patient_window = Window.partitionBy("patient_id").orderBy(
        "administration_date", "slice"
    )
    preceding_doses = F.sum("doses").over(patient_window) - F.col("doses")
    overflow_pages = (
        bucketed.groupBy(*day_key, "slice")
        .agg(F.count("*").alias("doses"))
        .withColumn("pages_filled", F.floor(preceding_doses / page_size))
        .filter(F.col("pages_filled") > 0)
        .withColumn(
            "page",
            F.dense_rank().over(
                Window.partitionBy("patient_id").orderBy("pages_filled")
            )
            + 1,
        )
    )
    return (
        skew_join(bucketed, overflow_pages, [*day_key, "slice"], "left")
        .groupBy(
            "patient_id", F.coalesce("page", F.lit(1)).cast("bigint").alias("page")
        )
        .agg(
            F.count("*").alias("doses"),
            F.sort_array(F.collect_list(F.struct(*HISTORY_ENTRY))).alias("history"),
        )
    )


def dose_series_dropout(events: DataFrame) -> DataFrame:
    """Compute the dropout rate and median days to the next dose, by antigen and dose number.

    A patient counts as continuing only if the next dose was administered on a later date.
    """
    dose_key = ["patient_id", "antigen", "dose_number"]
    dose_pairs = (
        events.filter(F.isnotnull("antigen") & (F.col("dose_number") >= 1))
        .selectExpr(
            "patient_id",
            "antigen",
            "stack(2, dose_number, administration_date, NULL, dose_number - 1, NULL, administration_date)"
            " AS (dose_number, this_dose, next_dose)",
        )
        .filter(F.col("dose_number") >= 1)
        .groupBy(*dose_key)
        .agg(
            F.min("this_dose").alias("this_dose"), F.min("next_dose").alias("next_dose")
        )
        .dropna(subset="this_dose")
    )
    gap_days = F.when(
        F.col("next_dose") > F.col("this_dose"), F.datediff("next_dose", "this_dose")
    )
    # Compute the exact median from a histogram of the gaps, so no task holds one value per patient.
    gap_histogram = dose_pairs.groupBy(
        "antigen", "dose_number", gap_days.alias("gap")
    ).count()
    patient_count = F.sum("count")
    continued_count = F.sum(F.when(F.isnotnull("gap"), F.col("count")).otherwise(0))
    return gap_histogram.groupBy("antigen", "dose_number").agg(
        patient_count.alias("patients"),
        continued_count.alias("continued"),
        percentage(patient_count - continued_count, patient_count).alias("dropout_pct"),
        F.percentile("gap", 0.5, F.col("count")).alias("median_gap_days"),
    )
