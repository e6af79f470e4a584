"""Shared streaming infrastructure: job lifecycle, late data handling and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alongside.functions.times import (
    HOUR,
    SECOND,
    micros_between,
    truncate_to_millisecond,
)
from alongside.operators.positions import filter_usable_reports
from alongside.operators.skew import broadcast_if_small
from alongside.session import setting
from alongside.sources import files
from alongside.sources.scratch import materialize, scratch_scope
from alongside.sources.table import Table

# Allowed lateness: the maximum delay between a report's event time and its arrival.
MAX_DELAY = 6 * HOUR

# State covers a full batch plus the watermark delay, and Spark's default state store keeps all of it on the heap.
# RocksDB keeps it on disk, with one fixed-size cache per executor. Explicit session settings take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def is_on_time() -> Column:
    """Return whether a report arrived between zero and `MAX_DELAY` after its event time, inclusive. Never null."""
    return (
        micros_between(truncate_to_millisecond("ts"), "received_at")
        .between(0, MAX_DELAY)
        .eqNullSafe(True)
    )


def filter_on_time_reports(stream_df: DataFrame) -> DataFrame:
    """Filter a stream to usable, on-time reports and add a watermark.

    Lateness is evaluated per row. If the stream is ordered by `received_at`, no remaining row can fall behind
    the watermark, so results do not depend on micro-batch boundaries.
    """
    return (
        filter_usable_reports(stream_df)
        .filter(is_on_time())
        .withWatermark("ts", f"{MAX_DELAY // SECOND + 1} seconds")
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes, which apply exactly once even if Spark replays the batch.

    Each table records the latest batch ID in the same commit as that batch's rows.
    """

    rows: DataFrame
    number: int

    def replace(
        self,
        table: Table,
        partitions: Iterable[str],
        rows: DataFrame,
        properties: Mapping | None = None,
    ) -> None:
        if table.properties.get("batch", -1) < self.number:
            table.replace(
                partitions, rows, {**(properties or {}), "batch": self.number}
            )

    def append(
        self, table: Table, rows: DataFrame, properties: Mapping | None = None
    ) -> None:
        self.replace(table, [], rows, properties)
        table.compact()

    def append_new(self, table: Table, rows: DataFrame) -> list[str]:
        """Deduplicate `rows`, append those not already in the table and return the partitions of the input.

        Existing rows are scanned only within the input's time range, and shuffled only if they may be duplicates.
        """
        rows = rows.select(table.schema.names)
        time_col = table.layout.order
        row_hash = F.xxhash64(*table.schema.names)
        partitions = table.partitions_of(rows)
        time_range = rows.agg(
            F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))
        ).first()
        candidates_df = (
            table.read(partitions)
            .filter(
                F.col(time_col).between(
                    *(
                        F.timestamp_micros(F.lit(bound).cast("long"))
                        for bound in time_range
                    )
                )
            )
            .join(
                broadcast_if_small(rows.select(row_hash.alias("content"))),
                row_hash == F.col("content"),
                "left_semi",
            )
        )
        self.append(table, rows.subtract(candidates_df))
        return partitions


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory and resumes from it on restart."""

    output_mode = "append"
    #: The job's output table.
    table: Table

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream_df

    @abstractmethod
    def store(self, batch: MicroBatch) -> None:
        """Update the tables with one non-empty micro-batch of `transform` output."""

    def start(
        self, *streams: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the streaming query. Without a `trigger`, it processes all available data and stops.

        `state_partitions` defaults to the session's shuffle partitions. Neither it nor the state store provider
        can change after the first start.
        """
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._receive)
            .trigger(**(trigger or {"availableNow": True}))
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_CONF.items()
        }
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with ExitStack() as stack:
            for key, value in settings.items():
                stack.enter_context(setting(self.spark, key, value))
            return writer.start()

    def close(self) -> None:
        """Flush buffered results. Call only after the input streams have permanently ended and the query has stopped."""

    def result(self) -> DataFrame:
        """Read the current contents of the output table."""
        return self.table.read()

    def _receive(self, rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Read the materialized batch through the job's session, because AQE is disabled in the streaming session.
            batch_df = materialize(rows, self.spark)
            if not batch_df.isEmpty():
                self.store(MicroBatch(batch_df, batch_id))


class WindowedJob(StreamJob):
    """A job whose `transform` is a single windowed aggregation that emits each window once it is complete.

    It must group by named columns and use aggregates whose state equals their result, such as count and max.
    """

    #: The grouping columns and the aggregates that `transform` returns, in order.
    columns: Sequence[str]

    def close(self) -> None:
        """Flush the final windows from the state store, since no later report will advance the watermark past them."""
        batch_ids = [
            int(name)
            for name in files.list_folder(self.spark, f"{self.checkpoint}/commits")
            if name.isdigit()
        ]
        if batch_ids:
            state_df = self.spark.read.format("statestore").load(self.checkpoint)
            self._receive(
                state_df.select(F.col("key.*"), F.col("value.*")).toDF(*self.columns),
                max(batch_ids) + 1,
            )
