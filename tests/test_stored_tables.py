"""Tests for atomic commits and change tracking in stored tables."""

import pytest
from pyspark.errors import PySparkException

from doseledger.operators.id_set import IdSet
from doseledger.sources import tables
from doseledger.sources.tables import Change, Warehouse
from tests.compare import collect_rows
from tests.records import make_dataframe

SCHEMA = "key string, value int"


def content(df) -> list[tuple]:
    return sorted(collect_rows(df), key=str)


@pytest.fixture
def table(spark, warehouse):
    silver_table = warehouse.table("silver.things")
    silver_table.replace(make_dataframe(spark, SCHEMA, [("a", 1), ("b", 2), (None, 3)]))
    return silver_table


def change(table, *rows):
    return table.append(
        make_dataframe(table.spark, f"{SCHEMA}, copies int", rows), key=["key"]
    )


def test_retractions_remove_only_earlier_rows(table):
    change(
        table, ("a", 1, -1), ("a", 10, 1), (None, 3, -1), (None, 30, 1), ("b", 2, -1)
    )
    change(table, ("b", 20, 1), ("a", 11, 1))
    assert content(table.read()) == [("a", 10), ("a", 11), ("b", 20), (None, 30)]


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.replace(make_dataframe(spark, SCHEMA, []))
    assert (snapshot_df.count(), table.read().count()) == (3, 0)


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    with pytest.raises(PySparkException):
        table.append(
            spark.range(4).selectExpr(
                "'c' AS key", "int(if(id = 3, raise_error('lost'), id)) AS value"
            )
        )
    assert table.current().version == 0
    assert table.append(make_dataframe(spark, SCHEMA, [("c", 4)])).read().count() == 4


def test_apply_rejects_stale_snapshot(spark, table):
    snapshot = table.current()
    changes_df = make_dataframe(spark, SCHEMA, [("c", 4)])
    table.apply(snapshot, changes_df)
    with pytest.raises(FileExistsError):
        table.apply(snapshot, changes_df)
    assert table.read().count() == 4


def test_change_set_omits_rows_inserted_then_retracted(table):
    change(table, ("a", 1, -1), ("a", 10, 1))
    latest = change(table, ("a", 10, -1), ("a", 11, 1))
    assert content(Change(0, latest).rows) == [("a", 1, -1), ("a", 11, 1)]
    assert content(Change(1, latest).before.read()) == [("a", 10), ("b", 2), (None, 3)]
    assert content(Change(latest.version, latest).rows) == []


def test_change_set_cannot_span_table_overwrite(spark, table):
    with pytest.raises(ValueError, match="does not record"):
        Change(0, table.replace(make_dataframe(spark, SCHEMA, [])))


def test_appends_never_rewrite_stored_rows(spark, table):
    for value in range(4):
        files_before = set(table.read().inputFiles())
        files_after = set(
            table.append(make_dataframe(spark, SCHEMA, [("c", value)]))
            .read()
            .inputFiles()
        )
        assert (
            files_before < files_after
            and spark.read.parquet(*files_after - files_before).count() == 1
        )


def test_id_lookup_in_large_table_prunes_buckets(spark, warehouse, tmp_path):
    df = spark.range(500).selectExpr("string(id) AS key", "int(id) AS value")
    table = warehouse.table("silver.things")
    table.replace(df, sorted_by="key", size=8 * tables.BUCKET_BYTES)
    snapshot = change(table, ("7", 7, -1), ("7", 70, 1))
    ids = IdSet(make_dataframe(spark, "key string", [("7",), ("8",)]))
    assert snapshot.rows().count() == 500
    # Corrupt the files in the pruned buckets to prove they are never opened.
    pruned = [
        file
        for file in tmp_path.rglob("_bucket=*/*.parquet")
        if int(file.parent.name[-1]) not in ids.buckets(8)
    ]
    for file in pruned:
        file.write_bytes(b"not Parquet")
    assert len(pruned) >= 6 and content(snapshot.rows(key=ids)) == [("7", 70), ("8", 8)]


def test_version_pointer_updates_on_non_local_filesystem(spark, tmp_path):
    viewfs_session = spark.newSession()
    viewfs_session.conf.set(
        "fs.viewfs.mounttable.tests.link./data", f"file://{tmp_path}"
    )
    table = Warehouse(viewfs_session, "viewfs://tests/data/warehouse").table(
        "silver.things"
    )
    for value in range(2):
        table.append(make_dataframe(viewfs_session, SCHEMA, [("a", value)]))
    assert content(table.read()) == [("a", 0), ("a", 1)]


def test_attached_data_is_read_in_place_and_not_modified(spark, warehouse, tmp_path):
    history_df = make_dataframe(spark, SCHEMA, [("a", 1)])
    history_df.write.parquet(str(tmp_path / "history"))
    files = sorted((tmp_path / "history").iterdir())
    bronze_table = warehouse.table("bronze.things")
    bronze_table.create(history_df.schema, attached=[str(tmp_path / "history")])
    assert content(
        bronze_table.append(make_dataframe(spark, SCHEMA, [("b", 2)])).read()
    ) == [("a", 1), ("b", 2)]
    assert sorted((tmp_path / "history").iterdir()) == files
    with pytest.raises(FileExistsError):
        bronze_table.create(history_df.schema)


def test_tables_are_resolved_by_layer_and_name(spark, warehouse, table):
    warehouse.store(
        "gold.sums", make_dataframe(spark, "total int, __parts int", [(6, 3)])
    )
    warehouse.create_views()
    assert warehouse.names() == ["gold.sums", "silver.things"]
    assert collect_rows(spark.sql("SELECT * FROM gold_sums")) == [(6,)]
    with pytest.raises(FileNotFoundError):
        warehouse.read("gold.nothing")
