"""Tests that bound the shuffle volume and data footprint of large jobs. Sizes are read from executed query plans."""

import contextlib
import io
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from doseledger import Register, Warehouse, schemas, session
from doseledger.functions.packing import pack_columns, unpack_columns
from doseledger.jobs import deploy
from doseledger.jobs.refresh import TABLE_DEFINITIONS, refresh
from doseledger.operators import blocking, id_set, joins
from doseledger.operators.edit_distance import similar_texts
from doseledger.plans import audits, gold, silver
from doseledger.sources import tables
from doseledger.streaming import gold_changes, silver_changes
from tests.compare import assert_results_equal, run_reference_query, collect_rows
from tests.records import (
    dose,
    make_dataframe,
    patient,
    provider,
    make_register,
    write_tables,
)

# Synthetic strings that contain or resemble the delimiters and markers used in packed rows.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "~",
    "=",
    "a",
    "a\0",
    "a\0=b",
    "a\1",
    "a\1\2",
    "a\1\3",
    "a\2",
    "\0~",
    "é😀",
)


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    return new_session


def measure_shuffle(df: DataFrame) -> tuple[float, float]:
    """Execute ``df`` and return the number of rows and uncompressed bytes shuffled."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    stats_pattern = r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w)\w*, rowCount=([\d.E+]+).*\n.*- Exchange"
    stages = re.findall(stats_pattern, plan.getvalue())
    row_count = sum(float(count) for *_, count in stages)
    return row_count, sum(
        float(size) * 1024 ** "BKMG".index(unit) for size, unit, _ in stages
    )


def capture_staged_dataframes(module, monkeypatch) -> list[DataFrame]:
    """Patch ``module.set_aside`` and return a list that collects the DataFrames it stages."""
    staged = []
    monkeypatch.setattr(
        module,
        "set_aside",
        lambda df, name: staged.append(df) or session.set_aside(df, name),
    )
    return staged


def test_table_with_few_buckets_is_written_compressed_without_shuffle(
    spark, warehouse, tmp_path
):
    df = spark.range(600, numPartitions=2).selectExpr("string(id) AS key")
    warehouse.table("silver.things").replace(
        df, sorted_by="key", size=3 * tables.BUCKET_BYTES
    )
    row_groups = [
        pq.read_metadata(file).row_group(0)
        for file in tmp_path.rglob("_bucket=*/*.parquet")
    ]
    assert [group.column(0).compression for group in row_groups] == ["ZSTD"] * 6
    assert sum(group.num_rows for group in row_groups) == 600


@pytest.mark.parametrize("few_bytes", [0, 2**20])
def test_table_read_does_not_shuffle_rows_without_retractions(
    large, tmp_path, monkeypatch, few_bytes
):
    monkeypatch.setattr(tables, "FEW_WITHDRAWN_BYTES", few_bytes)
    df = large.range(5000).selectExpr("string(nullif(id, 0)) AS key", "id AS value")
    table = Warehouse(large, str(tmp_path)).table("silver.things")
    table.replace(df)
    retractions_df = df.filter("value < 50").selectExpr("*", "-1 AS copies")
    table.append(
        retractions_df.union(df.filter("value < 10").selectExpr("*", "1")), key=["key"]
    )
    assert_results_equal(table.read(), df.filter("value < 10 OR value >= 50"))
    assert 0 < measure_shuffle(table.read())[0] < 500


@pytest.mark.parametrize("exact", [True, False])
def test_large_id_lookup_does_not_shuffle_unmatched_rows(large, exact):
    df = large.range(40_000).selectExpr("id", "string(id) AS key")
    lookup_ids = id_set.IdSet(df.filter("id % 100 = 0").select("key"), exact=exact)
    matched_df = lookup_ids.narrow(df, "key")
    assert matched_df.filter("id % 100 = 0").count() == 400
    assert_results_equal(matched_df.union(lookup_ids.exclude(df, "key")), df)
    assert 0 < measure_shuffle(matched_df)[0] < 4000


@pytest.fixture
def events(large) -> DataFrame:
    """Return eight consecutive events for each of 500 patients, with a distinct provider per patient."""
    return large.range(4000, numPartitions=2).selectExpr(
        *[
            f"string(id div 8) AS {name}"
            for name in ("patient_id", "provider_id", "practice_name")
        ],
        *[
            f"'Y' AS {name}"
            for name in (
                "provider_type",
                "provider_state",
                "patient_state",
                "nip_funded",
            )
        ],
        "string(id % 8) AS antigen",
        "DATE '2024-01-01' + int(id % 50) AS administration_date",
        "id % 20 AS reporting_lag_days",
    )


def test_provider_performance_reads_antigens_and_dates_from_provider_counts(events):
    counts_df = TABLE_DEFINITIONS[schemas.PROVIDER_COUNTS].build(events)
    actual_df = TABLE_DEFINITIONS[schemas.PERFORMANCE].build(
        events.drop("antigen", "administration_date"), counts_df
    )
    assert_results_equal(actual_df, gold.provider_performance(events))


def test_fuzzy_match_shuffle_does_not_grow_with_block_size(large):
    def count_shuffled_rows(block_size: int) -> float:
        texts_df = large.range(2000).selectExpr(
            f"id div {block_size} AS block", "left(md5(string(id)), 14) AS text"
        )
        return measure_shuffle(similar_texts(texts_df, 2))[0]

    assert 0 < count_shuffled_rows(1000) <= count_shuffled_rows(10)


def test_records_in_singleton_blocks_are_not_shuffled(large):
    df = large.range(2000).selectExpr(
        "id", "string(greatest(id, 1)) AS card", "repeat(string(id), 300) AS notes"
    )
    pairs_df = blocking.candidate_pairs(df, df.card, [["card"]], [["card"]])
    assert collect_rows(pairs_df.selectExpr("a.id AS a", "b.id AS b")) == [(0, 1)]
    assert 0 < measure_shuffle(pairs_df)[1] < 2000 * 100


def test_distinct_count_deltas_omit_unchanged_counts(events):
    base_df = gold.trend_events(events)
    changes_df = gold.trend_events(events.filter("patient_id = '7'"))
    deltas_df = gold_changes._compute_distinct_count_deltas(
        base_df.filter("patient_id != '7'"), changes_df, ["state"], "patient_id", "n"
    )
    assert collect_rows(deltas_df) == [("Y", 1)]


@pytest.mark.parametrize("name", [schemas.COVERAGE, schemas.MILESTONES])
def test_coverage_shuffles_one_row_per_patient_not_per_antigen(large, events, name):
    patient_exprs = (
        "'NSW' AS state",
        "false AS is_indigenous",
        "DATE '2020-01-01' AS date_of_birth",
    )
    patients_df = large.range(500).selectExpr(
        "string(id) AS patient_id", *patient_exprs
    )
    assert (
        0
        < measure_shuffle(TABLE_DEFINITIONS[name].build(events, patients_df))[0]
        < 500 * 5
    )


def test_milestone_update_shuffles_only_events_of_affected_patients(
    large, events, tmp_path, monkeypatch
):
    monkeypatch.setattr(id_set, "MOST_LISTED", 0)
    table = Warehouse(large, str(tmp_path)).table(schemas.EVENTS)
    table.replace(events)
    change_set = tables.Change(0, table.append(events.filter("patient_id = '7'")))
    totals_df, _ = gold_changes._affected_patients(
        change_set, change_set, with_days=True
    )
    assert sorted(collect_rows(totals_df.drop("latest_dose"))) == [
        ("-1:7", 8, 8),
        ("1:7", 16, 8),
    ]
    assert 0 < measure_shuffle(totals_df)[0] < 400


def test_packed_rows_preserve_sort_order_and_round_trip(spark):
    df = make_dataframe(
        spark,
        "a string, b string",
        [(a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS],
    )
    unpacked_df = unpack_columns(
        df.select(pack_columns(df.columns).alias("row")).orderBy("row"),
        "row",
        df.schema,
    )
    assert_results_equal(
        unpacked_df,
        df.orderBy(df.a.asc_nulls_last(), df.b.asc_nulls_last()),
        in_order=True,
    )


def test_reports_are_deduplicated_in_packed_form(large):
    raw_df = make_register(
        large, doses=[dose(patient_id=f"P{i}") for i in range(500)]
    ).raw_vaccinations
    assert 0 < measure_shuffle(silver.vaccinations(raw_df))[1] < 500 * 160


@pytest.mark.parametrize(("small_bytes", "shuffles"), [(2**20, 2), (0, 3)])
def test_provider_join_shuffles_doses_only_when_lookup_is_large(
    large, tmp_path, monkeypatch, small_bytes, shuffles
):
    monkeypatch.setattr(joins, "SMALL_LOOKUP_BYTES", small_bytes)
    doses = [
        dose(dose_number=str(i), vial_serial_number=text)
        for i, text in enumerate(EDGE_CASE_TEXTS * 20)
    ]
    data_dir = write_tables(
        tmp_path, [patient(), patient(state="WA")], [provider()], doses
    )
    events_df = Register.from_folder(large, data_dir).events()
    assert measure_shuffle(events_df)[0] // len(doses) == shuffles
    assert_results_equal(events_df, run_reference_query("vaccination_events", data_dir))


def max_stage_tasks(report_fn, large, data_dir: str, monkeypatch) -> int:
    """Return a report's maximum tasks per stage with 8 kB input partitions, where session defaults would use one."""
    monkeypatch.setitem(
        session.PARTITION_SIZE_SETTINGS, "spark.sql.files.maxPartitionBytes", 8000
    )
    original_settings = [
        large.conf.get(setting) for setting in session.PARTITION_SIZE_SETTINGS
    ]
    sc = large.sparkContext
    tracker = large.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", report_fn.__name__)
    report_fn(Register.from_folder(large, data_dir)).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert [
        large.conf.get(setting) for setting in session.PARTITION_SIZE_SETTINGS
    ] == original_settings
    stage_ids = [
        sid
        for job in tracker.getJobIdsForGroup(report_fn.__name__)
        for sid in tracker.getJobInfo(job).stageIds
    ]
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_profiling_limits_input_partition_size(large, medium_sample, monkeypatch):
    assert (
        max_stage_tasks(audits.raw_column_profile, large, medium_sample, monkeypatch)
        > 50
    )


def test_incremental_load_shuffles_only_stored_doses_with_matching_keys(
    large, tmp_path
):
    warehouse = Warehouse(large, str(tmp_path))
    raw_table = warehouse.table(schemas.VACCINATION_FEED.table)
    raw_table.append(
        make_register(
            large, doses=[dose(dose_number=str(i)) for i in range(500)]
        ).raw_vaccinations
    )
    snapshot = refresh(warehouse, [schemas.VACCINATIONS])[schemas.VACCINATIONS]
    batch = [
        dose("newer", load=1),
        dose("older", load=-1, dose_number="2"),
        dose("other", antigen="Hib"),
    ]
    raw_changes = tables.Change(
        1, raw_table.append(make_register(large, doses=batch).raw_vaccinations)
    )
    changes_df = silver_changes.dose_changes(snapshot, raw_changes)
    assert sorted(collect_rows(changes_df.select("vaccination_id", "copies"))) == [
        ("V1", -1),
        ("newer", 1),
        ("other", 1),
    ]
    assert 0 < measure_shuffle(changes_df)[0] < 50


def test_dose_validation_limits_input_partition_size(large, medium_sample, monkeypatch):
    assert (
        max_stage_tasks(audits.dose_validation, large, medium_sample, monkeypatch) > 50
    )


def test_provider_counts_partition_by_provider_and_split_skewed_keys(large, events):
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = events.selectExpr(
        "'hub' AS provider_id", *events.drop("provider_id").columns
    )
    counts_df = gold_changes.provider_tallies(
        events.unionByName(skewed_df).unionByName(skewed_df)
    )
    provider_partitions = set(
        collect_rows(
            counts_df.selectExpr("provider_id", "spark_partition_id() AS part")
        )
    )
    assert sum(provider_id == "hub" for provider_id, _ in provider_partitions) > 1
    assert len(provider_partitions) < 510


def test_active_periods_shuffle_only_counts_affected_by_retractions(events):
    is_retracted = "patient_id = '7' AND antigen = '0'"
    added_df, retracted_df = map(
        gold_changes.provider_tallies,
        (events, events.filter(is_retracted).selectExpr("*", "-1 AS copies")),
    )
    counts_df = session.set_aside(added_df.union(retracted_df), "tallies")
    expected_df = session.set_aside(
        gold.provider_performance(events.filter(f"NOT ({is_retracted})")), "expected"
    )
    totals_df = expected_df.drop(
        "first_vaccination_date", "last_vaccination_date", "distinct_vaccines_given"
    )
    actual_df = gold_changes._with_active_periods(totals_df, counts_df)
    assert_results_equal(actual_df, expected_df)
    assert 0 < measure_shuffle(actual_df)[0] < 2000


def test_refresh_matches_full_rebuild_when_large_change_skips_lookups(
    spark, warehouse, awkward, monkeypatch
):
    monkeypatch.setattr(tables, "LARGE_CHANGE_BYTES", 0)
    register = Register.from_folder(spark, awkward)
    tagged_dfs = [
        register.raw(feed).selectExpr("*", "pmod(hash(*), 2) = 0 AS late")
        for feed in schemas.FEEDS
    ]
    for batch_filter in ("NOT late", "late"):
        deploy.import_history(
            warehouse,
            Register(*[df.filter(batch_filter).drop("late") for df in tagged_dfs]),
        )
        snapshot = refresh(warehouse)[schemas.EVENTS]
    assert [
        list(tables.Change(since, snapshot).lookup("patient_id")) for since in (0, 1)
    ] == [[], ["patient_id"]]
    rebuilt = register.derived_tables()
    session.map_concurrently(
        spark,
        lambda name: assert_results_equal(warehouse.read(name), rebuilt[name]),
        rebuilt,
    )


def test_trends_shuffle_only_id_and_group_number_per_event(events):
    visits_df = events.drop("antigen").selectExpr("*", "string(NULL) AS antigen")
    counts_df = session.set_aside(gold_changes.provider_tallies(visits_df), "tallies")
    actual_df = TABLE_DEFINITIONS[schemas.TRENDS].build(visits_df, counts_df)
    assert_results_equal(actual_df, gold.monthly_vaccination_trends(visits_df))
    assert 0 < measure_shuffle(actual_df)[1] < 4000 * 2 * 56


def test_full_build_does_not_shuffle_doses_without_duplicates(large):
    reports = [
        *[dose(dose_number=str(i)) for i in range(500)],
        dose("newer", load=1),
        dose(dose_number="2"),
    ]
    raw_df = make_register(
        large, doses=reports + [dose(antigen=None, given=None)] * 2
    ).raw_vaccinations
    actual_df = TABLE_DEFINITIONS[schemas.VACCINATIONS].build(raw_df)
    assert_results_equal(actual_df, silver.vaccinations(raw_df))
    assert 0 < measure_shuffle(actual_df)[0] < 50


def test_raw_values_round_trip_and_are_stored_only_when_changed_by_cleansing(spark):
    fields = (
        "batch_number",
        "administration_date",
        "reporting_date",
        "vial_serial_number",
    )
    texts = (
        "2024-01-05",
        " 2024-01-05",
        "2024-1-5",
        "2024-02-30",
        "0001-01-01",
        "1582-10-10",
        *EDGE_CASE_TEXTS,
    )
    reports = [
        dose(patient_id=f"P{i}", **dict.fromkeys(fields, text))
        for i, text in enumerate(texts)
    ]
    raw_df = make_register(spark, doses=reports).raw_vaccinations
    silver_df = silver.vaccinations(raw_df)
    assert collect_rows(
        silver_df.filter("patient_id = 'P0'").select(
            [f"__sent_{name}" for name in fields]
        )
    ) == [(None,) * 4]
    assert_results_equal(
        silver.restore_raw_rows(silver_df, schemas.VACCINATION_FEED), raw_df
    )


def test_affected_patients_are_aggregated_before_shuffle(large, events, tmp_path):
    table = Warehouse(large, str(tmp_path)).table(schemas.EVENTS)
    table.replace(events.filter("antigen < '6'"))
    changes_df = events.filter("antigen >= '5'").selectExpr(
        "*", "if(antigen = '5', -1, 1) AS copies"
    )
    change_set = tables.Change(0, table.append(changes_df, key=["antigen"]))
    totals_df, _ = gold_changes._affected_patients(
        change_set, change_set, with_days=True
    )
    expected = [
        (f"{sign}:{i}", count, count)
        for sign, count in ((-1, 6), (1, 7))
        for i in range(500)
    ]
    assert sorted(collect_rows(totals_df.drop("latest_dose"))) == sorted(expected)
    assert 0 < measure_shuffle(totals_df)[0] < 4000


def test_incremental_events_refresh_does_not_restage_new_doses(
    spark, warehouse, monkeypatch
):
    deploy.import_history(
        warehouse,
        make_register(
            spark, [patient()], [provider()], [dose("early", patient_id="P2")]
        ),
    )
    refresh(warehouse, [schemas.EVENTS])
    deploy.import_history(
        warehouse,
        make_register(
            spark, [patient("P2")], [], [dose("new", reporting_date="2023-12-30")]
        ),
    )
    refresh(warehouse, [schemas.VACCINATIONS])
    staged = capture_staged_dataframes(silver_changes, monkeypatch)
    added_df = tables.Change(
        0, refresh(warehouse, [schemas.EVENTS])[schemas.EVENTS]
    ).rows
    assert dict(
        collect_rows(added_df.selectExpr("vaccination_id", "string(reporting_date)"))
    ) == {
        "early": None,
        "new": "2023-12-30",
    }
    assert [collect_rows(df.select("vaccination_id")) for df in staged] == [
        [("early",)]
    ]


def test_incremental_load_does_not_shuffle_new_reports_without_duplicates(
    large, tmp_path
):
    warehouse = Warehouse(large, str(tmp_path))
    raw_table = warehouse.table(schemas.VACCINATION_FEED.table)
    raw_table.append(make_register(large, doses=[dose()]).raw_vaccinations)
    snapshot = refresh(warehouse, [schemas.VACCINATIONS])[schemas.VACCINATIONS]
    batch = [dose("alone", patient_id="P2", dose_number=str(i)) for i in range(500)]
    batch += [
        dose(),
        dose("first", antigen="Hib"),
        dose("second", antigen="Hib", load=1),
    ]
    raw_changes = tables.Change(
        1, raw_table.append(make_register(large, doses=batch).raw_vaccinations)
    )
    changes_df = silver_changes.dose_changes(snapshot, raw_changes)
    assert sorted(collect_rows(changes_df.select("vaccination_id", "copies"))) == [
        ("alone", 1)
    ] * 500 + [("second", 1)]
    assert 0 < measure_shuffle(changes_df)[0] < 50
