"""Micro-batch processing with exactly-once writes to each target table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from doseledger.sources.tables import Table, Warehouse


@dataclass(frozen=True)
class Batch:
    """One micro-batch. After a restart, Spark replays the unfinished batch with the same id and rows."""

    stream: str
    number: int
    rows: DataFrame

    @property
    def mark(self) -> dict[str, int]:
        """The idempotency marker for this batch, which a table commits atomically with the rows."""
        return {f"stream.{self.stream}": self.number}

    def has_reached(self, table: Table) -> bool:
        """Return whether this batch is already committed to the table."""
        snapshot = table.latest()
        last_batch_id = (
            snapshot.pointer.inputs.get(f"stream.{self.stream}", -1) if snapshot else -1
        )
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of stream {self.stream}; restore the stream's checkpoint"
            )
        return last_batch_id == self.number

    def append_once(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` unless an earlier attempt already committed this batch."""
        if not self.has_reached(table):
            table.append(df, self.mark)


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    process_batch: Callable[[Batch], object],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start or resume a stream with trigger interval ``every``. If None, process the available input and stop."""
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(Batch(name, batch_id, batch_df))
    )
    writer = writer.option("checkpointLocation", warehouse.checkpoint(name))
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
    ).start()
