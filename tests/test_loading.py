"""Test landing file ingestion and feed exports. The malformed lines are synthetic test data."""

import os
import random
import re
from datetime import UTC, datetime
from uuid import uuid4

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from doseledger import Warehouse
from doseledger.jobs.monitor import file_load_results, get_load_table_versions
from doseledger.schemas import (
    HIDDEN_FILES,
    PATIENT_FEED,
    PROVIDER_FEED,
    REJECTED_LINES,
    VACCINATION_FEED,
)
from doseledger.session import new_run_folder
from doseledger.sources.exports import export_feed, read_export
from doseledger.sources.landing import file_report, read_lines
from doseledger.streaming.ingest import (
    SMALL_LOAD_MAX_LINES,
    load_landing,
    start_landing_stream,
)
from tests.compare import assert_results_equal, collect_rows
from tests.records import write_landing_file, make_register


def read_loaded_rows(warehouse, *columns, feed=PATIENT_FEED) -> list[tuple]:
    return sorted(
        collect_rows(warehouse.read(feed.table).select(*columns or feed.fields[:1])),
        key=str,
    )


def test_load_continues_after_malformed_records(spark, warehouse, landing):
    lines = [
        "header",
        'P1,"x,y", Ada ',
        'P2,"open',
        "",
        'P3,"","say ""hi"""',
        "P4",
        "P5" + ",more" * 20,
        "header",
    ]
    write_landing_file(landing, "patients.csv", "\r\n".join(lines))
    load_landing(warehouse, str(landing))
    assert read_loaded_rows(
        warehouse, "patient_id", "medicare_number", "first_name", "email"
    ) == [
        ("P1", "x,y", " Ada ", None),
        ("P3", None, 'say "hi"', None),
        ("P4", None, None, None),
        ("P5", "more", "more", "more"),
        ("header", None, None, None),
    ]
    assert collect_rows(warehouse.read(REJECTED_LINES).drop("landed_at")) == [
        ("patients.csv", 3, 'P2,"open\r')
    ]
    assert collect_rows(file_report(read_lines(spark, str(landing)))) == [
        ("patients.csv", "patients", 6, 5, 1, 4, 1, 3)
    ]


def test_files_are_routed_to_feeds_by_name(warehouse, landing):
    for name in ("old patients+1.csv.gz", "providers.csv", "PATIENTS.csv", "note.txt"):
        write_landing_file(landing, name, "header\n1\n")
    load_landing(warehouse, str(landing))
    assert read_loaded_rows(warehouse, "_source_file") == [("old patients+1.csv.gz",)]
    assert read_loaded_rows(warehouse, "_source_file", feed=PROVIDER_FEED) == [
        ("providers.csv",)
    ]
    assert read_loaded_rows(warehouse, feed=VACCINATION_FEED) == []


def test_files_are_loaded_exactly_once_regardless_of_age_and_left_unmodified(
    warehouse, landing
):
    write_landing_file(landing, "patients_1.csv", "header\nP1\n")
    load_landing(warehouse, str(landing))
    old_mtime = datetime(2001, 2, 3, 4, 5, tzinfo=UTC)
    os.utime(
        write_landing_file(landing, "patients_2.csv", "header\nP1\n"),
        (0, old_mtime.timestamp()),
    )
    original_contents = {file: file.read_bytes() for file in landing.iterdir()}
    for _ in range(2):
        load_landing(warehouse, str(landing))
    assert read_loaded_rows(warehouse) == [("P1",), ("P1",)]
    assert read_loaded_rows(warehouse, "_loaded_at")[0] == (
        old_mtime.replace(tzinfo=None),
    )
    assert {file: file.read_bytes() for file in landing.iterdir()} == original_contents


def test_redelivered_file_replaces_its_rows_only_if_content_changed(warehouse, landing):
    def write_and_load(**file_contents) -> list[tuple]:
        for name, content in file_contents.items():
            write_landing_file(landing, f"patients {name}.csv", content)
        versions_before = get_load_table_versions(warehouse)
        load_landing(warehouse, str(landing))
        return sorted(
            collect_rows(
                file_load_results(warehouse, versions_before).drop("file_name", "feed")
            )
        )

    assert (
        write_and_load(a='h\nP1\n"P2\n', b="h\nP3\n", c="h\nP4\n")
        == [("new", 0, 1, 1)] * 3
    )
    load_results = write_and_load(a="h\nP1\nP2\n", b="h\nP3\n", c="P4\n", d="h\nP5\n")
    assert load_results == [
        ("changed", 1, 0, 0),
        ("changed", 1, 2, 2),
        ("new", 0, 1, 1),
        ("unchanged", 0, 0, 1),
    ]
    assert write_and_load() == []
    assert read_loaded_rows(warehouse) == [("P1",), ("P2",), ("P3",), ("P5",)]
    assert warehouse.read(REJECTED_LINES).isEmpty()


def test_hidden_files_are_reported_until_renamed(warehouse, landing):
    (landing / "week [1]").mkdir()
    hidden_files = [
        write_landing_file(landing, name, "h\nP1\n")
        for name in ("_patients_b.csv", "week [1]/.patients_c.csv")
    ]
    write_landing_file(landing, "_SUCCESS", "")
    load_landing(warehouse, str(landing))
    assert sorted(collect_rows(warehouse.read(HIDDEN_FILES))) == [
        (f"file:{file}",) for file in hidden_files
    ]
    for file in hidden_files:
        file.rename(file.with_name(file.name[1:]))
    load_landing(warehouse, str(landing))
    assert warehouse.read(HIDDEN_FILES).isEmpty() and read_loaded_rows(warehouse) == [
        ("P1",),
        ("P1",),
    ]


def test_micro_batches_respect_byte_limit(warehouse, landing):
    for i in range(4):
        write_landing_file(landing, f"patients_{i}.csv", "header\nP1\n")
    start_landing_stream(warehouse, str(landing), bytes_per_batch=25).awaitTermination()
    assert (
        warehouse.table(PATIENT_FEED.table).current().version == 2
        and len(read_loaded_rows(warehouse)) == 4
    )


def test_quoted_fields_span_lines_only_in_multiline_mode(spark, tmp_path, landing):
    write_landing_file(
        landing,
        "patients.csv.gz",
        '"header\nP1,"a\r\n\r\nb ""c""",Ada\r\nP2,"open\nP3,"x"\n',
    )
    single_line_warehouse = Warehouse(spark, str(tmp_path / "by line"))
    multiline_warehouse = Warehouse(spark, str(tmp_path / "spanned"))
    load_landing(single_line_warehouse, str(landing))
    load_landing(multiline_warehouse, str(landing), multiline=True)
    assert read_loaded_rows(single_line_warehouse) == [("P3",)]
    assert read_loaded_rows(multiline_warehouse, *PATIENT_FEED.fields[:3]) == [
        ("P1", 'a\n\nb "c"', "Ada"),
        ("P3", "x", None),
    ]
    assert collect_rows(
        multiline_warehouse.read(REJECTED_LINES).select("line_no", "line")
    ) == [(5, 'P2,"open')]


def test_micro_batch_replay_is_idempotent(warehouse, landing):
    def fail_after_append() -> None:
        raise RuntimeError("stopped after the append")

    write_landing_file(landing, "patients.csv", 'header\nP1\n"open\n')
    with pytest.raises(Exception, match="stopped after the append"):
        start_landing_stream(
            warehouse, str(landing), after_batch=fail_after_append
        ).awaitTermination()
    load_landing(warehouse, str(landing))
    assert read_loaded_rows(warehouse) == [("P1",)]
    assert warehouse.read(REJECTED_LINES).count() == 1


def test_file_split_across_partitions_skips_one_header_and_preserves_line_numbers(
    spark, tmp_path, landing
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    write_landing_file(
        landing,
        "patients.csv",
        "".join(f"P{i}\n" for i in range(1, 901)).replace("P700", '"P700'),
    )
    load_landing(warehouse, str(landing))
    assert read_loaded_rows(warehouse) == sorted(
        [(f"P{i}",) for i in range(2, 901) if i != 700], key=str
    )
    assert collect_rows(warehouse.read(REJECTED_LINES).select("line_no", "line")) == [
        (700, '"P700')
    ]


def test_large_compressed_file_is_parsed_in_parallel(spark, warehouse, landing):
    num_lines = SMALL_LOAD_MAX_LINES + 1000
    write_landing_file(
        landing,
        "patients.csv.gz",
        "".join(f"P{i},{uuid4()}\n" for i in range(num_lines)),
    )
    load_landing(warehouse, str(landing))
    loaded_df = warehouse.read(PATIENT_FEED.table)
    assert sorted(collect_rows(loaded_df.select("patient_id"))) == sorted(
        (f"P{i}",) for i in range(1, num_lines)
    )
    assert len(loaded_df.inputFiles()) > 1 or spark.sparkContext.defaultParallelism <= 2


@given(
    st.lists(
        st.none() | st.text('a ,"\\\n\r\t#é😀', max_size=5), min_size=20, max_size=40
    )
)
@example(
    [
        "patient_id",
        "\ufeffa",
        "a\x00b",
        "\\",
        "\r",
        "\r\n",
        '""',
        " ",
        "",
        None,
        "x" * 100_000,
    ]
)
def test_export_round_trip_preserves_values(spark, values):
    rows = [
        {"patient_id": value, "address_line1": value, "email": value}
        for value in values
    ]
    expected_rows = [
        {field: value or None for field, value in row.items()} for row in rows
    ]
    export_dir = new_run_folder(spark, "export")
    export_feed(make_register(spark, rows).raw_patients, PATIENT_FEED, export_dir)
    expected_df = make_register(spark, expected_rows).raw_patients.select(
        *PATIENT_FEED.fields
    )
    assert_results_equal(read_export(spark, PATIENT_FEED, export_dir), expected_df)
    assert any(name.endswith(".csv.gz") for name in os.listdir(export_dir))
