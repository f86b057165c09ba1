"""Incremental maintenance of the gold tables from event changes.

Groups are never recomputed from their events, because the data can be heavily skewed towards one provider or state.
Instead, each rule computes deltas to the stored counts by looking up the events of the batch's patients and the
pre-aggregated counts (tallies) of its providers. Only the provider table grows with the register, so only it is
updated with change rows; the others have one row per state, month or similar, and are returned in full.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseledger.functions.packing import pack_columns, unpack_columns
from doseledger.functions.weights import WEIGHT_COLUMN, weighted_count, with_row_weights
from doseledger.operators.id_set import IdSet
from doseledger.operators.joins import (
    is_broadcastable,
    null_safe_join,
    bloom_filter_rows,
)
from doseledger.plans import gold
from doseledger.session import set_aside
from doseledger.sources.tables import Change, Snapshot

_PROVIDER_KEY = ("provider_id", "practice_name", "provider_type", "provider_state")
_PROVIDER_COUNTS_KEY = (
    *_PROVIDER_KEY,
    "administration_date",
    "patient_state",
    "antigen",
    "nip_funded",
)


def provider_tallies(events: DataFrame) -> DataFrame:
    """Count ``events`` per provider, day, patient state, antigen and funding.

    A provider's row count is bounded by the date range, regardless of event volume. Counts for changed events are
    simply appended. Range partitioning co-locates a provider's rows for compression and local aggregation, while
    splitting skewed providers across partitions.
    """
    provider_day_key = "provider_id", "administration_date"
    facts_schema = events.select(*_PROVIDER_COUNTS_KEY).drop(*provider_day_key).schema
    packed = with_row_weights(events).select(
        WEIGHT_COLUMN,
        *provider_day_key,
        pack_columns(facts_schema.names).alias("facts")
    )
    counts = (
        packed.repartitionByRange(*provider_day_key, "facts")
        .groupBy(*provider_day_key, "facts")
        .agg(weighted_count().alias("events"))
    )
    return unpack_columns(
        counts.filter(F.col("events") != 0), "facts", facts_schema
    ).select(*_PROVIDER_COUNTS_KEY, "events")


def tally_changes(events: Change) -> DataFrame:
    return provider_tallies(events.rows)


def coverage_after(stored: Snapshot, events: Change, patients: Change) -> DataFrame:
    """Return the coverage table with the affected patients' previous contributions replaced by their current ones."""
    deltas = gold.coverage_counts(
        *_affected_patients(events, patients, with_days=False)
    )
    return gold.with_coverage_rates(
        _apply_deltas(stored.rows(), gold.COVERAGE_KEY, deltas).filter(
            "total_patients > 0"
        )
    )


def milestones_after(stored: Snapshot, events: Change, patients: Change) -> DataFrame:
    """Return the milestone table with the affected children moved from their previous groups to their current ones."""
    deltas = gold.milestone_counts(
        *_affected_patients(events, patients, with_days=True)
    )
    return gold.with_milestone_rates(
        _apply_deltas(stored.rows(), gold.MILESTONE_KEY, deltas).filter(
            "total_children > 0"
        )
    )


def _affected_patients(
    events: Change, patients: Change, *, with_days: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the totals and records of the patients affected by a batch, using one lookup per table.

    Each patient appears under two ids: one for the previous state, with negatively weighted records, and one for the
    current state. Aggregating both gives each group's delta. Omitting dose dates reduces the shuffle size.
    """
    affected_ids = IdSet(
        events.rows.select("patient_id"),
        patients.rows.select("patient_id"),
        exact=False,
    )
    filters = {} if events.is_large else {"patient_id": affected_ids}
    patient_events, records = (
        change.standing(**filters).union(change.rows) for change in (events, patients)
    )
    dose_date = F.col("administration_date") if with_days else F.lit(None).cast("date")
    weight = F.col(WEIGHT_COLUMN)
    signed_id = F.concat_ws(":", "sign", "patient_id")

    def aggregate_totals(sign: int) -> Column:
        """Compute ``gold.patient_totals`` over the unchanged events plus the retracted (-1) or inserted (1) ones."""
        antigens = [
            F.collect_set(F.when(weight == value, F.col("antigen")))
            for value in (0, sign)
        ]
        return F.struct(
            F.lit(sign).alias("sign"),
            F.count_if(weight.isin(0, sign)).alias("events"),
            F.size(F.array_union(*antigens)).cast("bigint").alias("antigens"),
            F.max(F.when(weight.isin(0, sign), dose_date)).alias("latest_dose"),
        )

    before_and_after = patient_events.groupBy("patient_id").agg(
        F.array(aggregate_totals(-1), aggregate_totals(1)).alias("totals")
    )
    totals = (
        before_and_after.select("patient_id", F.inline("totals"))
        .filter("events > 0")
        .withColumn("patient_id", signed_id)
    )
    records = records.withColumn("sign", F.explode(F.lit([-1, 1]))).filter(
        weight != -F.col("sign")
    )
    return totals.drop("sign"), records.withColumns(
        {"patient_id": signed_id, WEIGHT_COLUMN: F.col("sign")}
    )


def trends(events: DataFrame, tallies: DataFrame) -> DataFrame:
    """Compute ``gold.monthly_vaccination_trends``, counting providers from ``tallies``."""
    return gold.with_trend_rates(
        _compute_trend_deltas(events.limit(0), events, tallies.limit(0), tallies)
    )


def trends_after(stored: Snapshot, events: Change, tallies: Change) -> DataFrame:
    """Return the trends table, updating the months affected by late reports and corrections."""
    previous_events = events.before.rows(**events.lookup("patient_id"))
    previous_tallies = tallies.before.rows(**tallies.lookup("provider_id"))
    deltas = _compute_trend_deltas(
        previous_events, events.rows, previous_tallies, tallies.rows.drop(WEIGHT_COLUMN)
    )
    return gold.with_trend_rates(
        _apply_deltas(stored.rows(), gold.TREND_KEY, deltas).filter(
            "doses_administered > 0"
        )
    )


def _compute_trend_deltas(
    previous: DataFrame,
    changed: DataFrame,
    previous_tallies: DataFrame,
    tallies: DataFrame,
) -> DataFrame:
    """Compute the trend count deltas from changed events and their ``tallies``.

    Each affected group is first assigned a surrogate id. Patients and providers are shuffled with that id instead of
    the full grouping key, and those in unaffected groups are not shuffled at all.
    """
    key = gold.TREND_KEY
    sums = (
        gold.trend_events(changed)
        .groupBy(*key)
        .agg(*gold.alias_metrics(gold.trend_sums()))
    )
    sums = set_aside(
        sums.withColumn("group", F.monotonically_increasing_id()), "trend-groups"
    )
    group_ids = (F.broadcast(sums) if is_broadcastable(sums) else sums).select(
        *key, "group"
    )

    def compute_distinct_deltas(
        inputs: Sequence[DataFrame], distinct_column: str, metric_name: str
    ) -> DataFrame:
        recent = [
            gold.trend_events(df.withColumnRenamed("events", WEIGHT_COLUMN))
            for df in inputs
        ]
        return _compute_distinct_count_deltas(
            *[null_safe_join(df, group_ids, key) for df in recent],
            ["group"],
            distinct_column,
            metric_name
        )

    patient_deltas = compute_distinct_deltas(
        [previous, changed], "patient_id", "unique_patients"
    )
    provider_deltas = compute_distinct_deltas(
        [previous_tallies, tallies], "provider_id", "active_providers"
    )
    return (
        _sum_by_key(["group"], sums.drop(*key), patient_deltas, provider_deltas)
        .join(group_ids, "group")
        .drop("group")
    )


def performance(events: DataFrame, tallies: DataFrame) -> DataFrame:
    """Compute ``gold.provider_performance``, taking antigens and dates from ``tallies``."""
    return _with_active_periods(
        _compute_provider_deltas(events.limit(0), events), tallies
    )


def _compute_provider_deltas(previous: DataFrame, changed: DataFrame) -> DataFrame:
    """Compute count deltas per provider. Range partitioning lets one task aggregate a provider unless it is skewed."""
    partition_key = ("provider_id", "patient_id")
    detail_columns = gold.PERFORMANCE_KEY[1:]
    inputs = [
        gold.performance_events(df).withColumn("details", pack_columns(detail_columns))
        for df in (previous, changed)
    ]
    event_counts = _union_event_counts(
        *inputs,
        ["patient_id", "provider_id", "details"],
        "reporting_lag_days",
        "nip_funded"
    )
    metrics = {
        **gold.performance_sums(),
        "unique_patients_served": _distinct_count_delta(),
        "moved": F.bool_or(F.col(WEIGHT_COLUMN) != 0),
    }
    deltas = (
        event_counts.repartitionByRange(*partition_key)
        .groupBy(*partition_key, "details")
        .agg(*gold.alias_metrics(metrics))
        .filter("moved")
    )
    per_provider = _sum_by_key(
        ["provider_id", "details"], deltas.drop("patient_id", "moved")
    )
    return unpack_columns(
        per_provider, "details", inputs[1].select(*detail_columns).schema
    )


def _with_active_periods(counts: DataFrame, tallies: DataFrame) -> DataFrame:
    """Build the provider table by adding active periods, distinct antigen counts and rates to ``counts``.

    Each task shuffles only one row per provider for the date and antigen aggregates.
    """
    key = gold.PERFORMANCE_KEY
    daily_counts = gold.performance_events(
        tallies.withColumnRenamed("events", WEIGHT_COLUMN)
    )
    antigen_count = (
        F.size(F.collect_set("antigen")).cast("bigint").alias("distinct_vaccines_given")
    )
    active_periods = (
        _apply_retractions(daily_counts, *key, "antigen", "administration_date")
        .groupBy(*key)
        .agg(*gold.active_period(), antigen_count)
    )
    return gold.with_performance_rates(null_safe_join(counts, active_periods, key))


def performance_changes(stored: Snapshot, events: Change, tallies: Change) -> DataFrame:
    """Return retractions and replacement rows for the providers that gained or lost events."""
    previous_events = events.before.rows(**events.lookup("patient_id"))
    deltas = set_aside(
        _compute_provider_deltas(previous_events, events.rows), "provider-moves"
    )
    provider_ids = IdSet(deltas.select("provider_id"), exact=False)
    previous_rows = stored.rows(provider_id=provider_ids)
    counts = _apply_deltas(previous_rows, gold.PERFORMANCE_KEY, deltas)
    updated_rows = _with_active_periods(
        counts, tallies.after.rows(provider_id=provider_ids)
    )
    return previous_rows.withColumn(WEIGHT_COLUMN, F.lit(-1)).unionByName(
        with_row_weights(updated_rows)
    )


def quality_after(stored: Snapshot, patients: Change, doses: Change) -> DataFrame:
    """Return the quality table with inserted rows added and retracted rows subtracted. No history is read."""
    deltas = gold.quality_counts(patients.rows, doses.rows)
    return gold.with_quality_rates(
        _apply_deltas(stored.rows(), gold.QUALITY_KEY, deltas)
    )


def _apply_deltas(
    stored: DataFrame, key: Sequence[str], deltas: DataFrame
) -> DataFrame:
    """Add ``deltas`` to the stored counts."""
    return _sum_by_key(key, stored.select(*deltas.columns), deltas)


def _sum_by_key(key: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column per ``key``."""
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in combined.columns
        if name not in key
    ]
    return combined.groupBy(*key).agg(*totals)


def _compute_distinct_count_deltas(
    previous: DataFrame,
    changed: DataFrame,
    key: Sequence[str],
    distinct_column: str,
    metric_name: str,
) -> DataFrame:
    """Return +1 for each ``distinct_column`` value that gains its first event in a group, and -1 if it loses its last.

    Stored rows are clustered by that column. Range partitioning preserves this, so the shuffle data compresses well.
    """
    grouped = (
        _union_event_counts(previous, changed, [distinct_column, *key])
        .repartitionByRange(distinct_column, *key)
        .groupBy(distinct_column, *key)
    )
    return (
        grouped.agg(_distinct_count_delta().alias(metric_name))
        .filter(F.col(metric_name) != 0)
        .drop(distinct_column)
    )


def _union_event_counts(
    previous: DataFrame, changed: DataFrame, columns: Sequence[str], *fact_columns: str
) -> DataFrame:
    """Union previous events (weight in ``before``) with changed events (weight in ``copies``, plus ``fact_columns``)."""
    previous = previous.select(
        *columns, F.col(WEIGHT_COLUMN).alias("before"), F.lit(0).alias(WEIGHT_COLUMN)
    )
    changed = changed.select(
        *columns, F.lit(0).alias("before"), WEIGHT_COLUMN, *fact_columns
    )
    return previous.unionByName(changed, allowMissingColumns=True)


def _distinct_count_delta() -> Column:
    """Return 1 if a group of ``_union_event_counts`` rows gains its first event, -1 if it loses its last, else 0."""
    return (F.sum("before") + F.sum(WEIGHT_COLUMN) > 0).cast("bigint") - (
        F.sum("before") > 0
    ).cast("bigint")


def _apply_retractions(weighted: DataFrame, *columns: str) -> DataFrame:
    """Return the combinations of ``columns`` that remain after retractions, as rows whose ``copies`` sum to the net count.

    Only rows that may match a retraction are shuffled.
    """
    weighted = weighted.select(*columns, WEIGHT_COLUMN)
    retractions = weighted.filter(F.col(WEIGHT_COLUMN) < 0)
    net_counts = (
        bloom_filter_rows(weighted, retractions, columns)
        .groupBy(*columns)
        .agg(weighted_count().alias(WEIGHT_COLUMN))
    )
    return (
        bloom_filter_rows(weighted, retractions, columns, "left_anti")
        .union(net_counts)
        .filter(F.col(WEIGHT_COLUMN) > 0)
    )
