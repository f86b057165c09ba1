"""Coverage metrics based on current patient records, so that duplicate records are not double-counted.

``patients`` has one row per patient. ``events`` may be the event table or the attributed doses; duplicates do not
affect the result. Events are aggregated to one row per patient before joining to patients, so no join has a hot key.
"""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseledger import targets
from doseledger.functions.dates import age_band, calendar_months_between, month_start
from doseledger.functions.ratios import percentage, point_difference
from doseledger.operators.ranking import top_n_per_key, rank_descending
from doseledger.plans import gold
from doseledger.plans.register import Register
from doseledger.session import truncate_lineage


def antigens_received(
    events: DataFrame, key_col: str = "patient_id", *extra_aggs: Column
) -> DataFrame:
    """Count distinct antigens for each ``key_col`` value that has events, and compute any ``extra_aggs``."""
    return events.groupBy(key_col).agg(
        F.count_distinct("antigen").alias("antigens_received"), *extra_aggs
    )


def _threshold_reached_dates(events: DataFrame, min_antigens: int) -> DataFrame:
    """Return the date (``reached_on``) each patient reached ``min_antigens`` distinct antigens, if they ever did."""
    first_doses = (
        events.dropna(subset="antigen")
        .groupBy("patient_id", "antigen")
        .agg(F.min("administration_date").alias("reached_on"))
    )
    earliest = top_n_per_key(first_doses, ["patient_id"], ["reached_on"], min_antigens)
    return earliest.filter(F.col("place") == min_antigens).select(
        "patient_id", "reached_on"
    )


def _count_covered(
    patients: DataFrame, events: DataFrame, group_cols: list[str], min_antigens: int
) -> DataFrame:
    return (
        patients.join(antigens_received(events), "patient_id", "left")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("total_patients"),
            F.count_if(F.col("antigens_received") >= min_antigens).alias("covered"),
        )
    )


def coverage_by_state_age(
    patients: DataFrame,
    events: DataFrame,
    as_of: date,
    min_antigens: int = targets.MIN_COVERED_ANTIGENS,
) -> DataFrame:
    """Return a coverage cube by state, age band on ``as_of`` and Indigenous status. Null marks a subtotal."""
    birth_date = F.col("date_of_birth")
    as_of_date = F.lit(as_of)
    with_age_group = patients.dropna(subset="state").withColumn(
        "age_group",
        F.when(birth_date <= as_of_date, age_band(birth_date, as_of_date)).otherwise(
            "Unknown"
        ),
    )
    group_cols = ["state", "age_group", "is_indigenous"]
    return (
        _count_covered(with_age_group, events, group_cols, min_antigens)
        .cube(*group_cols)
        .agg(
            F.sum("total_patients").alias("total_patients"),
            F.sum("covered").alias("covered"),
        )
        .withColumn("coverage_pct", percentage("covered", "total_patients"))
    )


def equity_gap(by_state_age: DataFrame) -> DataFrame:
    """Return Indigenous minus other patients' coverage, crude and age-adjusted, for each state with both groups.

    Children receive more antigens than adults, so a younger population can hide a gap. The adjusted gap is the
    Mantel-Haenszel mean of the gaps within age bands, and is null if no band contains both groups.
    """
    pivoted = (
        by_state_age.dropna()
        .withColumn(
            "side", F.when(F.col("is_indigenous"), "indigenous").otherwise("other")
        )
        .groupBy("state", "age_group")
        .pivot("side", ["indigenous", "other"])
        .agg(
            F.sum("total_patients").alias("patients"), F.sum("covered").alias("covered")
        )
    )
    gap = F.expr(
        "100 * (indigenous_covered / indigenous_patients - other_covered / other_patients)"
    )
    weight = F.expr("1 / (1 / indigenous_patients + 1 / other_patients)")
    adjusted_gap = (F.sum(gap * weight) / F.sum(weight)).cast("decimal(18,9)")
    indigenous_pct = percentage(
        F.sum("indigenous_covered"), F.sum("indigenous_patients")
    )
    other_pct = percentage(F.sum("other_covered"), F.sum("other_patients"))
    return (
        pivoted.groupBy("state")
        .agg(
            F.sum("indigenous_patients").alias("indigenous_patients"),
            F.sum("other_patients").alias("other_patients"),
            indigenous_pct.alias("indigenous_pct"),
            other_pct.alias("other_pct"),
            point_difference(indigenous_pct, other_pct).alias("gap_pct"),
            F.round(adjusted_gap, 2).cast("double").alias("age_adjusted_gap_pct"),
        )
        .dropna(subset="gap_pct")
    )


def cohort_milestone_coverage(
    patients: DataFrame,
    events: DataFrame,
    as_of: date,
    min_antigens: int = targets.MIN_MILESTONE_ANTIGENS,
    target_pct: float = targets.COVERAGE_TARGET_PCT,
) -> DataFrame:
    """Return the share of all children immunised on time for each elapsed milestone, by birth year and state."""
    milestones = [
        F.struct(
            F.lit(label).alias("milestone"),
            F.add_months("date_of_birth", months).alias("due"),
        )
        for label, months in targets.MILESTONE_MONTHS.items()
    ]
    is_on_time = F.col("reached_on") <= F.col("due")
    counts = (
        patients.join(
            _threshold_reached_dates(events, min_antigens), "patient_id", "left"
        )
        .select("*", F.inline(F.array(*milestones)))
        .filter(F.col("due") <= F.lit(as_of))
        .groupBy(
            "milestone",
            F.year("date_of_birth").cast("bigint").alias("birth_year"),
            "state",
        )
        .agg(
            F.count("*").alias("total_children"),
            F.count_if(is_on_time).alias("fully_immunised"),
        )
    )
    return gold.with_milestone_rates(counts, target_pct).drop("target_rate_pct")


def postcode_coverage_gaps(
    patients: DataFrame,
    events: DataFrame,
    min_antigens: int = targets.MIN_COVERED_ANTIGENS,
    target_pct: float = targets.COVERAGE_TARGET_PCT,
) -> DataFrame:
    """Rank each state's postcodes by how many more patients must be covered to reach the target."""
    group_cols = ["state", "postcode"]
    required = F.ceil(
        F.col("total_patients") * F.lit(Decimal(str(target_pct)) / 100)
    ).cast("bigint")
    gaps = _count_covered(
        patients.dropna(subset=group_cols), events, group_cols, min_antigens
    ).withColumns(
        {
            "coverage_pct": percentage("covered", "total_patients"),
            "shortfall": F.greatest(required - F.col("covered"), F.lit(0)),
        }
    )
    ranked = rank_descending(truncate_lineage(gaps), ["state"], "shortfall")
    return ranked.select(*gaps.columns, F.col("rank").alias("rank_in_state"))


def undervaccinated_patients(
    patients: DataFrame,
    events: DataFrame,
    min_antigens: int = targets.MIN_COVERED_ANTIGENS,
) -> DataFrame:
    """Return the patients below the antigen threshold, with the date and provider of their latest dose."""
    latest_first = F.struct(-F.unix_date("administration_date"), "provider_id")
    history = antigens_received(
        events,
        "patient_id",
        F.max("administration_date").alias("last_vaccination_date"),
        F.min(latest_first)["provider_id"].alias("last_provider_id"),
    )
    return (
        patients.select("patient_id", "state", "postcode", "date_of_birth")
        .join(history, "patient_id", "left")
        .fillna({"antigens_received": 0})
        .filter(F.col("antigens_received") < min_antigens)
    )


def coverage_growth(
    patients: DataFrame,
    events: DataFrame,
    min_antigens: int = targets.MIN_COVERED_ANTIGENS,
) -> DataFrame:
    """Return the cumulative coverage of each state's current patients by month, filling in missing months."""
    newly_covered = truncate_lineage(
        patients.dropna(subset="state")
        .join(_threshold_reached_dates(events, min_antigens), "patient_id", "left")
        .groupBy("state", month_start("reached_on").alias("month"))
        .agg(F.count("*").alias("newly_covered"))
    )
    first_month = newly_covered.agg(F.min("month")).scalar()
    span_months = newly_covered.agg(
        calendar_months_between(F.min("month"), F.max("month"))
    ).scalar()
    date_spine = (
        newly_covered.groupBy("state")
        .agg(F.sum("newly_covered").alias("total_patients"))
        .withColumns({"first_month": first_month, "span": span_months})
        .withColumn("step", F.explode(F.sequence(F.lit(0), "span")))
        .select(
            "state",
            "total_patients",
            F.add_months("first_month", "step").alias("month"),
        )
    )
    cumulative = F.sum("newly_covered").over(
        Window.partitionBy("state").orderBy("month")
    )
    return (
        date_spine.join(newly_covered, ["state", "month"], "left")
        .fillna({"newly_covered": 0})
        .select(
            "state",
            "month",
            "newly_covered",
            cumulative.alias("covered"),
            "total_patients",
        )
        .withColumn("coverage_pct", percentage("covered", "total_patients"))
    )


def coverage_snapshot_diff(register: Register, cutoff: datetime) -> DataFrame:
    """Compare the coverage table built from rows loaded before ``cutoff`` with the current one."""

    def build_snapshot(source: Register, label: str) -> DataFrame:
        return source.coverage().select(
            *gold.COVERAGE_KEY,
            F.col("total_patients").alias(f"patients_{label}"),
            F.col("patients_3plus_antigens").alias(f"covered_{label}"),
            F.col("coverage_rate_pct").alias(f"rate_{label}_pct"),
        )

    count_cols = ["patients_then", "patients_now", "covered_then", "covered_now"]
    rate_cols = ["rate_then_pct", "rate_now_pct"]
    change = point_difference(F.col("rate_now_pct"), F.col("rate_then_pct")).alias(
        "change_pct"
    )
    joined = build_snapshot(register.loaded_before(cutoff), "then").join(
        build_snapshot(register, "now"), list(gold.COVERAGE_KEY), "full"
    )
    return joined.fillna(0, count_cols).select(
        *gold.COVERAGE_KEY, *count_cols, *rate_cols, change
    )
