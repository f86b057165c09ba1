"""Refresh input scales with batch size. Records read are counted from the event log of a dedicated Spark session."""

import json
import os
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

from pyspark.sql import functions as F

from doseledger import Warehouse
from doseledger.jobs.deploy import attach_history
from doseledger.jobs.refresh import refresh
from doseledger.schemas import EVENTS, LOADED_AT, VACCINATION_FEED
from doseledger.session import session_builder
from doseledger.sources.tables import Change
from tests.conftest import JVM_OPTIONS


def records_read_by_step(event_log: Path) -> Counter:
    """Count the input records read by tasks, grouped by their job's ``step`` local property."""
    step_by_stage, records_read = {}, Counter()
    with event_log.open() as lines:
        for event in (
            json.loads(line)
            for line in lines
            if "JobStart" in line[:40] or "TaskEnd" in line[:40]
        ):
            if "Stage IDs" in event:
                step_by_stage |= dict.fromkeys(
                    event["Stage IDs"], event["Properties"].get("step")
                )
            else:
                records_read[step_by_stage[event["Stage ID"]]] += event["Task Metrics"][
                    "Input Metrics"
                ]["Records Read"]
    return records_read


def rebuild_and_correct_one_dose(data_dir: str, folder: Path) -> Counter:
    (folder / "events").mkdir()
    log_conf = {
        "enabled": "true",
        "dir": str(folder / "events"),
        "compress": "false",
        "rolling.enabled": "false",
    }
    builder = (
        session_builder()
        .master("local[4]")
        .config(map={f"spark.eventLog.{k}": v for k, v in log_conf.items()})
    )
    builder = builder.config("spark.driver.extraJavaOptions", JVM_OPTIONS).config(
        "spark.driver.memory", "3g"
    )
    with builder.config("spark.sql.shuffle.partitions", "4").getOrCreate() as spark:
        warehouse = Warehouse(spark, str(folder / "warehouse"))
        attach_history(warehouse, data_dir)
        spark.sparkContext.setLocalProperty("step", "rebuild")
        refresh(warehouse)

        spark.sparkContext.setLocalProperty("step", "other")
        raw = warehouse.table(VACCINATION_FEED.table)
        dose_df = (
            raw.read()
            .filter(
                F.col("vaccination_id")
                == warehouse.read(EVENTS).tail(1)[0].vaccination_id
            )
            .limit(1)
        )
        raw.append(
            dose_df.withColumns(
                {
                    "nip_funded": F.lit("?"),
                    LOADED_AT: F.expr("TIMESTAMP_NTZ '2030-01-01'"),
                }
            )
        )
        spark.sparkContext.setLocalProperty("step", "correction")
        assert not Change(0, refresh(warehouse)[EVENTS]).rows.isEmpty()
    return records_read_by_step(next((folder / "events").glob("local-*")))


def test_single_row_correction_reads_under_10_percent_of_full_rebuild(tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
        records_read = pool.submit(
            rebuild_and_correct_one_dose, data_dir, tmp_path
        ).result()
    assert 0 < records_read["correction"] < records_read["rebuild"] / 10, records_read
    assert records_read[None] == 0
