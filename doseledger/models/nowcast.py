"""Nowcast monthly dose counts by adjusting for reporting delays."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.dates import calendar_months_between, timestamp_ntz_literal
from doseledger.plans.activity import reporting_delay_triangle
from doseledger.schemas import LOADED_AT
from doseledger.session import truncate_lineage


def monthly_dose_nowcast(raw_vaccinations: DataFrame, as_of: date) -> DataFrame:
    """Return the known, estimated and eventual dose counts for each month from the first load up to ``as_of``.

    ``as_of`` must be the first day of a month, and only rows loaded before that day count as known. Their full
    delay distribution gives the expected unreported share of a month's doses at each age. That share is imputed
    from a blend of the month's own count and the same month of the prior year (Benktander's method), so even a
    month with no known doses gets an estimate. Months before the first load are excluded, because their delays
    only reflect the backfill.
    """
    if as_of.day != 1:
        raise ValueError(
            "delays are counted in whole months, so as_of must be the first day of one"
        )
    loaded = raw_vaccinations.filter(
        F.col(LOADED_AT) < timestamp_ntz_literal(datetime.combine(as_of, time.min))
    )
    triangle = truncate_lineage(reporting_delay_triangle(loaded))
    age = (calendar_months_between("month", F.lit(as_of)) - 1).cast("bigint")
    first_load = F.min(F.add_months("month", F.col("delay_months").cast("int")))
    month_range = F.sequence(
        first_load, F.add_months(F.lit(as_of), -1), F.expr("INTERVAL 1 MONTH")
    )
    month_spine = (
        triangle.agg(month_range.alias("months"))
        .select(F.explode("months").alias("month"))
        .withColumn("age", age)
    )
    triangle = month_spine.join(triangle, "month", "left").fillna(
        0, ["delay_months", "doses"]
    )

    known = F.col("known_doses")
    missing_share = F.col("missing")
    by_month = triangle.groupBy("month", "age").agg(F.sum("doses").alias("known_doses"))
    by_month = by_month.join(_missing_shares(triangle), "age")
    chain_ladder = F.try_divide(known, 1 - missing_share)
    prior_year = F.lag(chain_ladder).over(
        Window.partitionBy(F.month("month")).orderBy("month")
    )
    estimate = known + missing_share * (
        known + missing_share * F.coalesce(prior_year, chain_ladder, known)
    )
    totals = (
        reporting_delay_triangle(raw_vaccinations)
        .groupBy("month")
        .agg(F.sum("doses").alias("eventual_doses"))
    )
    estimates = by_month.select("month", known, estimate.alias("estimated_doses"))
    return (
        estimates.join(totals, "month", "left")
        .fillna(0, ["eventual_doses"])
        .orderBy("month")
    )


def _missing_shares(triangle: DataFrame) -> DataFrame:
    """Estimate the share of doses reported after each ``age`` by the chain-ladder method, one row per month of delay.

    Each development factor compares cumulative doses at consecutive delays, over all months old enough to have both.
    """
    by_age = triangle.selectExpr(
        "stack(2, delay_months, doses, 0L, age, 0L, doses) AS (age, arriving, outgrown)"
    )
    by_age = by_age.groupBy("age").agg(
        F.sum("arriving").alias("arriving"), F.sum("outgrown").alias("outgrown")
    )
    cumulative_doses = F.sum(F.col("arriving") - F.col("outgrown")).over(
        Window.orderBy("age")
    ) + F.col("outgrown")
    by_age = by_age.withColumn(
        "in_before",
        1 - F.coalesce(F.try_divide("arriving", cumulative_doses), F.lit(0)),
    )
    later_ages = Window.orderBy(F.desc("age")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return by_age.select(
        "age",
        (1 - F.coalesce(F.product("in_before").over(later_ages), F.lit(1))).alias(
            "missing"
        ),
    )
