"""Provider reports: reporting timeliness, peer ranking and shared-patient networks."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseledger.functions.dates import working_days_between
from doseledger.functions.ratios import percentage
from doseledger.operators.components import label_components
from doseledger.operators.joins import skew_join
from doseledger.operators.overlap import overlap_links
from doseledger.operators.ranking import rank_descending
from doseledger.plans.gold import PERFORMANCE_KEY
from doseledger.session import truncate_lineage
from doseledger.targets import LATE_AFTER_DAYS


def working_day_timeliness(
    doses: DataFrame, late_after: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count late reports per provider by working days and calendar days. Negative lags are treated as unmeasurable."""
    calendar_lag = F.col("reporting_lag_days")
    working_lag = F.when(
        calendar_lag >= 0, working_days_between("administration_date", "reporting_date")
    )
    measurable_count = F.count("working_lag")
    late_count = F.count_if(F.col("working_lag") > late_after)
    return (
        doses.dropna(subset="provider_id")
        .withColumn("working_lag", working_lag)
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("doses"),
            measurable_count.alias("measurable"),
            late_count.alias("late_working"),
            F.count_if(calendar_lag > late_after).alias("late_calendar"),
            percentage(measurable_count - late_count, measurable_count).alias(
                "on_time_pct"
            ),
            F.avg("working_lag").alias("avg_working_lag"),
        )
    )


def peer_ranking(performance: DataFrame) -> DataFrame:
    """Rank providers by dose volume and compare late reporting rates within each provider type and state."""
    metrics = performance.selectExpr(
        *PERFORMANCE_KEY,
        "total_doses_administered AS doses",
        "late_reports_count AS late",
    )
    return rank_descending(
        truncate_lineage(metrics),
        ["provider_type", "state"],
        "doses",
        totals=["doses", "late"],
    ).select(
        *PERFORMANCE_KEY,
        "doses",
        F.col("group_size").alias("peers"),
        F.col("rank").alias("volume_rank"),
        percentage("doses", "group_doses").alias("dose_share_pct"),
        percentage("late", "doses").alias("late_pct"),
        percentage("group_late", "group_doses").alias("peer_late_pct"),
    )


def networks(
    events: DataFrame,
    min_shared: int = 3,
    min_overlap_ratio: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Group providers into networks, the connected components of the shared-patient graph.

    Two providers are linked if they share at least ``min_shared`` patients and those make up at least
    ``min_overlap_ratio`` of each provider's patients.
    """
    provider_patients = truncate_lineage(
        events.select("provider_id", "patient_id").distinct()
    )
    edges = overlap_links(provider_patients, min_shared, min_overlap_ratio)
    members = label_components(
        provider_patients.select("provider_id").distinct(),
        edges,
        "provider_id",
        "network_id",
    )
    provider_counts = members.groupBy("network_id").agg(
        F.count("*").alias("network_providers")
    )
    patient_counts = (
        skew_join(provider_patients, members, "provider_id")
        .groupBy("network_id")
        .agg(F.count_distinct("patient_id").alias("network_patients"))
    )
    enriched = skew_join(
        members, provider_counts.join(patient_counts, "network_id"), "network_id"
    )
    return enriched.select(
        "provider_id", "network_id", "network_providers", "network_patients"
    )
