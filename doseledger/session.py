"""Helpers for session setup, the shared scratch folder, and running independent Spark actions concurrently."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning for large runs; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A dose takes about 20 bytes in Parquet but over 300 in a sort, so default 128 MB partitions do not fit in memory.
PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * 2**20,
}


def session_builder(app_name: str = "doseledger") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master and memory are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="doseledger-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/doseledger/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def set_aside(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` like ``truncate_lineage``, but as Parquet, to get size statistics and column pruning."""
    folder = new_run_folder(df.sparkSession, prefix)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` with ``set_aside`` and have Spark clean up its shuffle files right after the write.

    This temporarily changes a session-wide setting, so use it only in jobs that run one action at a time.
    """
    conf = df.sparkSession.conf
    was_disabled = conf.get(_SHUFFLE_CLEANUP_KEY) != "true"
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return set_aside(df, prefix)
    finally:
        if was_disabled:
            conf.set(_SHUFFLE_CLEANUP_KEY, "false")


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's partition sizes at ``PARTITION_SIZE_SETTINGS``. Smaller values are kept."""
    with ExitStack() as stack:
        for key, max_bytes in PARTITION_SIZE_SETTINGS.items():
            original_value = spark.conf.get(key)
            number, unit = re.search(
                r"(\d+)([kmgtp]?)", original_value.lower()
            ).groups()
            if int(number) * 1024 ** "bkmgtp".index(unit or "b") > max_bytes:
                stack.callback(spark.conf.set, key, original_value)
                spark.conf.set(key, max_bytes)
        yield


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently. Wait for all of them before raising the first failure."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
