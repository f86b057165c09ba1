"""Versioned tables stored as plain Parquet folders, with a manifest (pointer file) listing the committed folders.

::

    silver/vaccinations/_current.json
                        full-<id>/                             all rows, as of the last rebuild
                        _version=1/_attempt=<id>/copies=1/     rows inserted by the next refresh
                        _version=1/_attempt=<id>/copies=-1/    rows deleted by that refresh

A job writes a new folder and then commits by swapping the manifest, so an interruption leaves either the old or the
new version. Data files are never rewritten or removed. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doseledger.functions.weights import WEIGHT_COLUMN
from doseledger.operators.id_set import IdSet, hash_bucket
from doseledger.operators.joins import bloom_filter_rows, skew_join
from doseledger.session import small_tasks
from doseledger.sources.files import FileSystem

VERSION = "_version"
BUCKET = "_bucket"

# Columns with this prefix are used only by refreshes and are hidden from readers.
INTERNAL_COLUMN_PREFIX = "__"

# For id lookups, tables are partitioned into hash buckets of about this size, with files sorted by id in small pages.
BUCKET_BYTES = 2**30
_ROWS_PER_PAGE = 1000

# Up to this many buckets, each task writes one file per bucket. Above it, a shuffle avoids small files.
_MAX_FILES_PER_TASK = 16

# Broadcast the deleted keys when the deleted rows total at most this many bytes.
FEW_WITHDRAWN_BYTES = 2**20

# A change exceeding both this size and this fraction of its table affects too many ids for lookups to be worthwhile.
LARGE_CHANGE_BYTES = 2**20
LARGE_CHANGE_SHARE = 0.25


def drop_internal_columns(rows: DataFrame) -> DataFrame:
    """Drop the internal columns that are hidden from readers."""
    return rows.drop(
        *[
            column
            for column in rows.columns
            if column.startswith(INTERNAL_COLUMN_PREFIX)
        ]
    )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching load timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


class ChangeFolder(NamedTuple):
    name: str
    withdraws: bool
    written_at: str


@dataclass(frozen=True)
class Manifest:
    """The schema, data folders and layout of one table version."""

    schema: dict
    created: int  # version of the last rebuild; each change folder increments the table version
    full: list[str]
    changes: list[ChangeFolder] = field(default_factory=list)
    key: list[str] = field(
        default_factory=list
    )  # delete key; rows that share it are deleted together
    sorted_by: str | None = None
    buckets: int = 1
    inputs: dict[str, int] = field(
        default_factory=dict
    )  # source table versions or stream batch ids already applied

    @classmethod
    def from_json(cls, data: dict) -> Manifest:
        return cls(
            **{**data, "changes": [ChangeFolder(*folder) for folder in data["changes"]]}
        )


class Table:
    """A versioned table stored under one path."""

    def __init__(self, warehouse: Warehouse, path: str):
        self.spark = warehouse.spark
        self.files = warehouse.files
        self._clock = warehouse.clock
        self.path = path
        self._pointer_file = f"{path}/_current.json"

    def latest(self) -> Snapshot | None:
        """Return the latest snapshot, or None if the table does not exist."""
        if not self.files.exists(self._pointer_file):
            return None
        return Snapshot(
            self,
            Manifest.from_json(json.loads(self.files.read_text(self._pointer_file))),
        )

    def current(self) -> Snapshot:
        """Return the latest snapshot, raising ``FileNotFoundError`` if the table does not exist."""
        snapshot = self.latest()
        if snapshot is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return snapshot

    def read(self) -> DataFrame:
        return self.current().read()

    def create(self, schema: StructType, attached: Sequence[str] = ()) -> Snapshot:
        """Create the table, either empty or over the ``attached`` Parquet folders, which are read in place."""
        return self._switch(None, Manifest(schema.jsonValue(), 0, list(attached)))

    def replace(
        self,
        rows: DataFrame,
        inputs: Mapping[str, int] | None = None,
        sorted_by: str | None = None,
        size: int = 0,
    ) -> Snapshot:
        """Create or overwrite the table, laid out for lookups by ``sorted_by`` given an estimated ``size`` in bytes."""
        previous = self.latest()
        folder = f"{self.path}/full-{uuid.uuid4().hex}"
        num_buckets = max(1, math.ceil(size / BUCKET_BYTES)) if sorted_by else 1
        if num_buckets > 1:
            bucketed_df = rows.withColumn(BUCKET, hash_bucket(sorted_by, num_buckets))
            if num_buckets > _MAX_FILES_PER_TASK:
                bucketed_df = bucketed_df.hint("rebalance", BUCKET)
            _create_writer(bucketed_df, sorted_by, BUCKET).parquet(folder)
        else:
            _create_writer(rows, sorted_by).parquet(folder)
        manifest = Manifest(
            rows.schema.jsonValue(),
            previous.version + 1 if previous else 0,
            [folder.rpartition("/")[2]],
        )
        return self._switch(
            previous,
            replace(
                manifest,
                sorted_by=sorted_by,
                buckets=num_buckets,
                inputs=dict(inputs or {}),
            ),
        )

    def append(
        self,
        rows: DataFrame,
        inputs: Mapping[str, int] | None = None,
        key: Sequence[str] = (),
    ) -> Snapshot:
        """Call ``apply`` on the latest snapshot, creating the table if it does not exist."""
        return self.apply(
            self.latest() or self.create(rows.drop(WEIGHT_COLUMN).schema),
            rows,
            inputs,
            key,
        )

    def apply(
        self,
        previous: Snapshot,
        rows: DataFrame,
        inputs: Mapping[str, int] | None = None,
        key: Sequence[str] = (),
    ) -> Snapshot:
        """Insert ``rows`` or, if they have a ``copies`` column, insert those with 1 and delete those with -1.

        Deletes must include every existing row for their ``key``. The commit fails if the table has changed since
        ``previous``, so changes are never applied twice.
        """
        manifest = previous.pointer
        name = f"{VERSION}={previous.version + 1}/_attempt={uuid.uuid4().hex}"
        if WEIGHT_COLUMN in rows.columns:
            _create_writer(rows, manifest.sorted_by, WEIGHT_COLUMN).parquet(
                f"{self.path}/{name}"
            )
        else:
            _create_writer(rows, manifest.sorted_by).parquet(
                f"{self.path}/{name}/{WEIGHT_COLUMN}=1"
            )
        folder = ChangeFolder(
            name,
            self.files.exists(f"{self.path}/{name}/{WEIGHT_COLUMN}=-1"),
            self._clock().isoformat(),
        )
        inputs = {**manifest.inputs, **(inputs or {})}
        key = list(key or manifest.key)
        return self._switch(
            previous,
            replace(
                manifest, changes=[*manifest.changes, folder], inputs=inputs, key=key
            ),
        )

    def _switch(self, previous: Snapshot | None, pointer: Manifest) -> Snapshot:
        latest = self.latest()
        if (latest and latest.pointer) != (previous and previous.pointer):
            raise FileExistsError(f"{self.path} was written by another job")
        self.files.publish_text(self._pointer_file, json.dumps(asdict(pointer)))
        return Snapshot(self, pointer)


def _create_writer(
    rows: DataFrame, sorted_by: str | None, *partition_columns: str
) -> DataFrameWriter:
    if sorted_by is None:
        writer = rows.write
    else:
        sorted_df = rows.sortWithinPartitions(*partition_columns, sorted_by)
        writer = sorted_df.write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
    return writer.option("compression", "zstd").partitionBy(*partition_columns)


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of a table, defined by one manifest. Later writes do not affect it."""

    table: Table
    pointer: Manifest

    @property
    def version(self) -> int:
        return self.pointer.created + len(self.pointer.changes)

    def read(self) -> DataFrame:
        return drop_internal_columns(self.rows())

    def rows(self, **id_filters: IdSet) -> DataFrame:
        """Return the rows including internal columns, optionally filtered by id, as in ``patient_id=ids``."""
        return self.versioned_rows(**id_filters).drop(VERSION)

    def versioned_rows(self, **id_filters: IdSet) -> DataFrame:
        """Return the same data as ``rows``, plus the ``_version`` that inserted each row."""
        manifest = self.pointer
        df = self._scan(self.full_folders(), *[BUCKET] * (manifest.buckets > 1))
        if manifest.buckets > 1 and manifest.sorted_by in id_filters:
            df = df.filter(
                F.col(BUCKET).isin(
                    id_filters[manifest.sorted_by].buckets(manifest.buckets)
                )
            )
        df = df.drop(BUCKET).withColumn(VERSION, F.lit(manifest.created))
        if manifest.changes:
            df = df.union(self.change_rows(1))
        for column, ids in id_filters.items():
            df = ids.narrow(df, column)
        return self.still_standing(df, **id_filters)

    def change_rows(self, weight: int, since: int = -1) -> DataFrame:
        """Return rows inserted (1) or deleted (-1) after version ``since`` or the last rebuild, with ``_version``."""
        changes = self.pointer.changes[max(since - self.pointer.created, 0) :]
        folders = [
            f"{self.table.path}/{folder.name}"
            for folder in changes
            if weight > 0 or folder.withdraws
        ]
        df = self._scan(folders, VERSION, WEIGHT_COLUMN, basePath=self.table.path)
        return df.filter(F.col(WEIGHT_COLUMN) == weight).drop(WEIGHT_COLUMN, "_attempt")

    def still_standing(self, rows: DataFrame, **id_filters: IdSet) -> DataFrame:
        """Filter out the versioned ``rows`` whose key was deleted in a later version."""
        folders = [
            f"{self.table.path}/{change.name}/{WEIGHT_COLUMN}=-1"
            for change in self.pointer.changes
            if change.withdraws
        ]
        if not folders:
            return rows
        deletes_df = self.change_rows(-1)
        key = self.pointer.key
        for column, ids in id_filters.items():
            deletes_df = deletes_df.filter(ids.may_hold(column))
        tombstones_df = (
            deletes_df.groupBy(*key)
            .agg(F.max(VERSION).alias(VERSION))
            .alias("withdrawn")
        )
        key_condition = " AND ".join(
            f"stored.`{column}` <=> withdrawn.`{column}`" for column in key
        )
        is_deleted = F.expr(
            f"{key_condition} AND stored.{VERSION} < withdrawn.{VERSION}"
        )
        if sum(map(self.table.files.size, folders)) <= FEW_WITHDRAWN_BYTES:
            return rows.alias("stored").join(
                F.broadcast(tombstones_df), is_deleted, "left_anti"
            )
        retained_df = skew_join(
            bloom_filter_rows(rows, deletes_df, key).alias("stored"),
            tombstones_df,
            is_deleted,
            "left_anti",
        )
        return bloom_filter_rows(rows, deletes_df, key, "left_anti").union(retained_df)

    def full_folders(self) -> list[str]:
        return [
            folder if "/" in folder else f"{self.table.path}/{folder}"
            for folder in self.pointer.full
        ]

    def size(self) -> int:
        """Return the total size in bytes of the snapshot's data folders."""
        change_paths = [
            f"{self.table.path}/{folder.name}" for folder in self.pointer.changes
        ]
        return sum(map(self.table.files.size, [*self.full_folders(), *change_paths]))

    def _scan(
        self, folders: Sequence[str], *partition_columns: str, **options: str
    ) -> DataFrame:
        schema = StructType.fromJson(self.pointer.schema)
        for column in partition_columns:
            schema.add(column, "integer")
        df = self.table.spark.read.schema(schema).options(**options).parquet(*folders)
        return df if folders else df.filter(F.lit(False))


@dataclass(frozen=True)
class Change:
    """The changes to a table from version ``since`` to snapshot ``after``.

    ``since`` must not precede the table's last rebuild.
    """

    since: int
    after: Snapshot

    def __post_init__(self):
        if self.since < self.after.pointer.created:
            raise ValueError(
                f"{self.after.table.path} does not record what changed since version {self.since}"
            )

    @property
    def before(self) -> Snapshot:
        manifest = self.after.pointer
        return replace(
            self.after,
            pointer=replace(
                manifest, changes=manifest.changes[: self.since - manifest.created]
            ),
        )

    @property
    def folders(self) -> list[ChangeFolder]:
        return self.after.pointer.changes[self.since - self.after.pointer.created :]

    @cached_property
    def rows(self) -> DataFrame:
        """The net inserts (``copies`` 1) and deletes (-1). Rows inserted and then deleted in the range are omitted."""
        inserts_df = self.after.change_rows(1, self.since)
        deletes_df = self.after.change_rows(-1, self.since).drop(VERSION)
        if any(folder.withdraws for folder in self.folders[1:]):
            all_inserts_df = inserts_df.drop(VERSION)
            inserts_df = self.after.still_standing(inserts_df)
            deletes_df = deletes_df.union(inserts_df.drop(VERSION)).exceptAll(
                all_inserts_df
            )
        return (
            inserts_df.drop(VERSION)
            .withColumn(WEIGHT_COLUMN, F.lit(1))
            .union(deletes_df.withColumn(WEIGHT_COLUMN, F.lit(-1)))
        )

    def standing(self, **id_filters: IdSet) -> DataFrame:
        """Return the rows matching ``id_filters`` that were unchanged across the version range, with ``copies`` 0."""
        unchanged_df = self.after.versioned_rows(**id_filters).filter(
            F.col(VERSION) <= self.since
        )
        return unchanged_df.drop(VERSION).withColumn(WEIGHT_COLUMN, F.lit(0))

    def ids(self, column: str) -> IdSet:
        """Return the values of ``column`` in the changed rows. Large sets may include false positives."""
        return IdSet(self.rows.select(column), exact=False)

    @cached_property
    def is_large(self) -> bool:
        size = self.after.size()
        return size - self.before.size() > max(
            LARGE_CHANGE_BYTES, LARGE_CHANGE_SHARE * size
        )

    def lookup(self, column: str) -> dict[str, IdSet]:
        """Return the ``Snapshot.rows`` filter for the changed ids, or no filter (a full scan) after a large change."""
        return {} if self.is_large else {column: self.ids(column)}


class Warehouse:
    """The tables under one root folder, addressed as ``layer.name``. ``clock`` timestamps loads and refreshes."""

    def __init__(
        self, spark: SparkSession, root: str, clock: Callable[[], datetime] = utc_now
    ):
        self.spark, self.clock = spark, clock
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, self.root)
        self._state_file = f"{self.root}/_complete.json"

    def __contains__(self, name: str) -> bool:
        return self.table(name).latest() is not None

    def table(self, name: str) -> Table:
        return Table(self, f"{self.root}/{name.replace('.', '/')}")

    def names(self) -> list[str]:
        """List the names of all tables in the warehouse."""
        layers = [
            layer for layer in self.files.names(self.root) if not layer.startswith("_")
        ]
        candidates = [
            f"{layer}.{name}"
            for layer in layers
            for name in self.files.names(f"{self.root}/{layer}")
        ]
        return [name for name in candidates if name in self]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite a table and return its stored rows."""
        with small_tasks(rows.sparkSession):
            return self.table(name).replace(rows).read()

    def complete_state(self) -> dict[str, Snapshot]:
        """Return the snapshots from the last completed refresh of all tables, or an empty dict if there was none.

        This gives readers a consistent view across tables while another job is refreshing them.
        """
        manifests = (
            json.loads(self.files.read_text(self._state_file))
            if self.files.exists(self._state_file)
            else {}
        )
        return {
            name: Snapshot(self.table(name), Manifest.from_json(manifest))
            for name, manifest in manifests.items()
        }

    def mark_complete(self, state: Mapping[str, Snapshot]) -> None:
        manifests = {name: asdict(snapshot.pointer) for name, snapshot in state.items()}
        self.files.publish_text(self._state_file, json.dumps(manifests))

    def is_up_to_date(self) -> bool:
        """Return whether all tables are unchanged since the last completed refresh."""
        snapshots = self.complete_state().values()
        return bool(snapshots) and all(
            snapshot.version == snapshot.table.current().version
            for snapshot in snapshots
        )

    def create_views(self) -> None:
        """Register the current version of each table as a temporary view named ``layer_name``."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name.replace(".", "_"))

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"
