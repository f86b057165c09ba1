"""Monthly activity metrics: distinct patient counts and reporting delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.dates import calendar_months_between, month_start
from doseledger.functions.ratios import percentage
from doseledger.plans import silver
from doseledger.schemas import LOADED_AT


def monthly_distinct_patients(events: DataFrame) -> DataFrame:
    """Return exact monthly, trailing 12-month and first-time distinct patient counts per state.

    A visit keeps a patient in the trailing window for twelve months. Each visit emits +1 when the previous visit
    expires (or immediately, if no earlier visit is still in the window) and -1 when it expires itself. The running
    sum of these deltas is the trailing count, using three rows per visit rather than twelve.
    """
    visits = events.select(
        F.col("patient_state").alias("state"),
        "patient_id",
        month_start("administration_date").alias("visit"),
    ).distinct()
    previous_visit = F.lag("visit").over(
        Window.partitionBy("patient_id", "state").orderBy("visit")
    )
    deltas = visits.withColumn("previous", previous_visit).selectExpr(
        "state",
        """stack(3,
            visit,                                     1,  0, int(previous IS NULL),
            greatest(visit, add_months(previous, 12)), 0,  1, 0,
            add_months(visit, 12),                     0, -1, 0
        ) AS (month, seen, step, first_time)""",
    )
    monthly = deltas.groupBy("state", "month").agg(
        F.sum("seen").alias("patients"),
        F.sum("step").alias("step"),
        F.sum("first_time").alias("first_time_patients"),
    )
    trailing = (
        F.sum("step")
        .over(Window.partitionBy("state").orderBy("month"))
        .alias("patients_12_months")
    )
    return monthly.select(
        "state", "month", "patients", trailing, "first_time_patients"
    ).filter(F.col("patients") > 0)


def reporting_delay_triangle(raw_vaccinations: DataFrame) -> DataFrame:
    """Return the completeness of each month's dose count by months of delay. A dose counts when first loaded."""
    first_loads = (
        silver.dose_reports(raw_vaccinations)
        .dropna(subset="__given_on")
        .groupBy(*silver.DOSE_KEY)
        .agg(F.min(LOADED_AT).alias(LOADED_AT))
    )
    dose_counts = first_loads.groupBy(
        month_start("__given_on").alias("month"),
        calendar_months_between("__given_on", LOADED_AT)
        .cast("bigint")
        .alias("delay_months"),
    ).agg(F.count("*").alias("doses"))
    month_window = Window.partitionBy("month")
    cumulative = F.sum("doses").over(month_window.orderBy("delay_months"))
    return dose_counts.withColumns(
        {
            "cumulative_doses": cumulative,
            "completeness_pct": percentage(
                cumulative, F.sum("doses").over(month_window)
            ),
        }
    )
