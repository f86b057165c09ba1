"""Aggregations that shuffle small mergeable sketches instead of individual values."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doseledger.functions.dates import month_start
from doseledger.functions.weights import weighted_count, with_row_weights

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
_HLL_BITS = 14

# A frequent-items sketch of this size overcounts by at most 0.022% of the rows.
_TRACKED_VALUES = 10_000
_SKETCHES_PER_MERGE = 256


def estimate_patient_reach(events: DataFrame) -> DataFrame:
    """Estimate distinct patients and providers by state and month, by month, by year and overall.

    Sketches are built once at the finest grain and merged for each rollup level, which avoids double counting.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketches = (
        with_row_weights(events)
        .groupBy(month_start("administration_date").alias("month"), "patient_state")
        .agg(
            weighted_count().alias("doses"),
            F.hll_sketch_agg(F.xxhash64("patient_id"), _HLL_BITS).alias("patients"),
            F.hll_sketch_agg(F.xxhash64("provider_id"), _HLL_BITS).alias("providers"),
        )
    )
    sketches_by_level = sketches.selectExpr(
        """stack(4,
            'state_month', month,                patient_state,
            'month',       month,                NULL,
            'year',        trunc(month, 'year'), NULL,
            'all',         NULL,                 NULL
        ) AS (level, period_start, state)""",
        "doses",
        "patients",
        "providers",
    )
    return sketches_by_level.groupBy("level", "period_start", "state").agg(
        F.sum("doses").alias("doses"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
        F.hll_sketch_estimate(F.hll_union_agg("providers")).alias("approx_providers"),
    )


def lag_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute reporting lag percentiles by provider type and state.

    Lags are whole days, so a histogram is both exact and smaller than a quantile sketch.
    """
    group_keys = ["provider_type", "state"]
    histogram = (
        with_row_weights(events)
        .dropna(subset="reporting_lag_days")
        .groupBy(
            "provider_type",
            F.col("provider_state").alias("state"),
            "reporting_lag_days",
        )
        .agg(weighted_count().alias("reports"))
    )
    window = Window.partitionBy(*group_keys)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("reports").over(window.orderBy("reporting_lag_days")),
            "total": F.sum("reports").over(window),
        }
    )
    reaches_percentile = {
        p: F.col("up_to") * 100 >= F.col("total") * p for p in percentiles
    }
    return cumulative.groupBy(*group_keys).agg(
        F.sum("reports").alias("reports"),
        *[
            F.min(F.when(reaches_percentile[p], F.col("reporting_lag_days"))).alias(
                f"p{p}_lag_days"
            )
            for p in percentiles
        ],
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: Decimal = Decimal("0.0015")
) -> DataFrame:
    """Find each column's values with an estimated relative frequency of at least ``min_share``, in one pass.

    Sketches are merged in two stages so that no task receives one from every input partition.
    """
    bucketed = df.select(
        *columns,
        (F.spark_partition_id() / _SKETCHES_PER_MERGE).cast("int").alias("merge"),
    )
    partial_sketches = (
        bucketed.unpivot("merge", list(columns), "column_name", "value")
        .groupBy("column_name", "merge")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {_TRACKED_VALUES}) AS sketch"),
        )
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {_TRACKED_VALUES}) AS sketch"),
    )
    return (
        merged_sketches.selectExpr(
            "column_name",
            "rows",
            f"inline(approx_top_k_estimate(sketch, {_TRACKED_VALUES})) AS (value, approx_rows)",
        )
        .filter(
            F.isnotnull("value") & (F.col("approx_rows") >= F.col("rows") * min_share)
        )
        .drop("rows")
    )
