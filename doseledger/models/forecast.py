"""Twelve-month dose forecast by state and antigen."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.dates import calendar_months_between


def monthly_dose_forecast(
    trends: DataFrame, cut_off: date, yearly_decay: float = 0.6
) -> DataFrame:
    """Return twelve monthly forecasts per series, starting with the month of ``cut_off``, alongside the actuals.

    Individual series are too sparse to estimate seasonality, so it is pooled across states for each antigen. A
    forecast is the antigen's trailing twelve-month volume times the state's share times the month's share. Shares
    use exponentially decaying yearly weights, and seasonality is shrunk towards uniform to discount sampling noise.
    """
    doses = F.col("doses_administered")
    months_ahead = F.col("months_ahead")
    weight = F.pow(F.lit(yearly_decay), F.floor((-months_ahead - 1) / 12))
    monthly_totals = (
        trends.dropna(subset=["state", "antigen"])
        .withColumn("months_ahead", calendar_months_between(F.lit(cut_off), "month"))
        .groupBy("state", "antigen", F.pmod(months_ahead, F.lit(12)).alias("step"))
        .agg(
            F.sum(F.when(months_ahead.between(0, 11), doses)).alias("actual_doses"),
            F.sum(F.when(months_ahead.between(-12, -1), doses)).alias("last_year"),
            F.sum(
                F.when(months_ahead < 0, (doses * weight).cast("decimal(24,8)"))
            ).alias("history"),
        )
    )
    by_step = F.map_from_entries(
        F.collect_list(
            F.struct("step", F.struct("actual_doses", "last_year", "history"))
        )
    )
    grid = (
        monthly_totals.groupBy("state", "antigen")
        .agg(by_step.alias("by_step"), F.count("history").alias("past_months"))
        .filter(F.col("past_months") > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .withColumn("figures", F.try_element_at("by_step", "step"))
        .select("state", "antigen", "step", "figures.*")
        .fillna(0)
    )

    def sum_history(*extra_keys: str) -> Column:
        return (
            F.sum("history")
            .over(Window.partitionBy("antigen", *extra_keys))
            .cast("double")
        )

    shares = grid.withColumns(
        {
            "volume": F.sum("last_year").over(Window.partitionBy("antigen")),
            "evidence": sum_history(),
            "state_share": F.try_divide(sum_history("state"), sum_history()),
            "above_even": F.try_divide(sum_history("step"), sum_history()) - 1 / 12,
        }
    )
    # With no seasonality, the chi-square statistic has mean 11 (the degrees of freedom for twelve months).
    chi_square_term = (12 * F.col("evidence") * F.pow("above_even", 2)).cast(
        "decimal(28,8)"
    )
    chi_square = (
        F.sum(chi_square_term)
        .over(Window.partitionBy("antigen", "state"))
        .cast("double")
    )
    seasonality = F.greatest(1 - F.try_divide(F.lit(11), chi_square), F.lit(0))
    forecast = (
        F.col("volume")
        * F.col("state_share")
        * (1 / 12 + seasonality * F.col("above_even"))
    )
    return shares.select(
        "state",
        "antigen",
        F.add_months(F.lit(cut_off.replace(day=1)), "step").alias("month"),
        "actual_doses",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_doses"),
    )
