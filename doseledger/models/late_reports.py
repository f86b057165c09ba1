"""Predict which doses will be reported late."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.functions.weights import WEIGHT_COLUMN, weighted_count
from doseledger.models.logistic import fit_probability
from doseledger.operators.joins import null_safe_join, skew_join
from doseledger.session import truncate_lineage
from doseledger.targets import LATE_AFTER_DAYS

OUTPUT_COLUMNS = (
    "vaccination_id",
    "patient_id",
    "provider_id",
    "antigen",
    "administration_date",
)
INPUT_COLUMNS = (*OUTPUT_COLUMNS, "reporting_lag_days", "school_program")

# Smoothing strength: above this many doses, a provider's own history outweighs the prior for its type.
_PRIOR_DOSES = 10


def late_report_risk(
    doses: DataFrame,
    current_providers: DataFrame,
    cut_off: date,
    late_after_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Train on doses administered before ``cut_off`` and score those administered on or after it.

    Lateness depends mostly on the provider, so the main feature is its historical late rate, smoothed towards the
    rate for its provider type. Logistic regression combines this target encoding with a school programme flag.
    """
    labelled = truncate_lineage(
        doses.dropna(subset="reporting_lag_days").select(
            *OUTPUT_COLUMNS,
            (F.col("reporting_lag_days") > late_after_days).alias("is_late"),
            F.col("school_program").eqNullSafe("Y").alias("at_school"),
        )
    )
    is_training = F.col("administration_date") < F.lit(cut_off)
    history = truncate_lineage(
        labelled.filter(is_training)
        .groupBy("provider_id", "at_school", "is_late")
        .agg(F.count("*").alias(WEIGHT_COLUMN))
    )
    late_count, total_count = history.agg(
        weighted_count(F.col("is_late")), weighted_count()
    ).first()
    global_rate = (late_count + 0.5) / (total_count + 1)
    provider_stats = truncate_lineage(
        _provider_lateness_stats(history, current_providers, global_rate)
    )

    def with_late_rate(
        df: DataFrame, excluded_late: str = "0", excluded_doses: str = "0"
    ) -> DataFrame:
        rate_sql = f"(late - {excluded_late} + {_PRIOR_DOSES} * type_share) / (doses - {excluded_doses} + {_PRIOR_DOSES})"
        joined = skew_join(df, provider_stats, "provider_id", "left")
        return joined.withColumn(
            "share", F.coalesce(F.expr(rate_sql), F.lit(global_rate))
        )

    # Leave-one-out encoding avoids target leakage, which would make the model over-trust short provider histories.
    training = with_late_rate(history, excluded_late="int(is_late)", excluded_doses="1")
    probability = fit_probability(
        training, ["round(ln(share / (1 - share)), 2)", "at_school"], "is_late"
    )
    return with_late_rate(labelled.filter(~is_training)).select(
        *OUTPUT_COLUMNS, "is_late", probability.alias("late_probability")
    )


def _provider_lateness_stats(
    history: DataFrame, current_providers: DataFrame, global_rate: float
) -> DataFrame:
    """Return each provider's historical ``doses`` and ``late`` counts, and the smoothed late rate for its type."""
    provider_counts = (
        history.dropna(subset="provider_id")
        .groupBy("provider_id")
        .agg(
            weighted_count().alias("doses"),
            weighted_count(F.col("is_late")).alias("late"),
        )
        .join(
            current_providers.select("provider_id", "provider_type"),
            "provider_id",
            "full",
        )
        .fillna(0)
    )
    smoothed_rate = (F.sum("late") + _PRIOR_DOSES * global_rate) / (
        F.sum("doses") + _PRIOR_DOSES
    )
    type_rates = provider_counts.groupBy("provider_type").agg(
        smoothed_rate.alias("type_share")
    )
    return null_safe_join(provider_counts, type_rates, ["provider_type"])
