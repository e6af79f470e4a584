"""Partitioned Parquet result tables with staged writes, committed only after the new data is fully written.

Overwriting a Parquet directory in place deletes it before the new data exists, and dynamic partition overwrite
cannot empty a partition. Writes are therefore staged in directories that Parquet readers ignore, then moved in:

    <table>/start_month=2024-02/part-*.parquet      current data
    <table>/_staged/<write>/...                     staged data, not yet visible
    <table>/_replaced/<write>/...                   superseded data
    <table>/_versions/0000000003.json               commit log entry: file moves and run metadata

A write is committed once its JSON file exists. If a job stops after the commit but before the last move, opening
the table completes the moves. A run deletes only the replaced files that it wrote itself. Files from other runs
stay under `_replaced`, which a retention policy can clear whenever no job is writing.
"""

from __future__ import annotations

import contextlib
import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alongside.days import DateRange
from alongside.functions.times import utc_day, utc_month
from alongside.schemas import check_columns, conform_to_schema
from alongside.session import setting
from alongside.sources import files


@dataclass(frozen=True)
class PartitionLayout:
    """Physical layout: rows are partitioned into `partition=value` directories and sorted by `order` in each file."""

    partition: str
    value: Callable[[], Column]
    order: str
    #: Clustering key. Rows with the same value are co-located, so each file covers a narrow range of the sort column.
    cluster: Callable[[], Column] | None = None
    #: Rebalance into evenly sized files. Not worth the shuffle for short-lived data that arrives in time order.
    rebalance: bool = True


def daily_layout(time: str) -> PartitionLayout:
    return PartitionLayout("utc_date", lambda: utc_day(time), time)


def monthly_layout(time: str) -> PartitionLayout:
    return PartitionLayout(
        f"{time.removesuffix('_time')}_month",
        lambda: utc_month(time),
        time,
        lambda: utc_day(time),
    )


class Table:
    """A Parquet table with optimistic concurrency: a commit fails if another writer committed since it was opened.

    As with any Parquet directory, replacing a partition invalidates DataFrames previously read from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionLayout | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.layout = layout
        version_files = files.list_folder(spark, f"{self.path}/_versions")
        self._state = {
            "version": 0,
            "writes": {},
            "properties": {},
            "schema": schema.jsonValue(),
        }
        if latest := max(
            (name for name in version_files if name.endswith(".json")), default=None
        ):
            self._state = json.loads(
                files.read_text(spark, f"{self.path}/_versions/{latest}")
            )
            if f"{latest}.done" not in version_files:
                self._finish_moves()

    @property
    def exists(self) -> bool:
        return self._state["version"] > 0

    @property
    def properties(self) -> dict:
        return self._state["properties"]

    @property
    def stored_schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"])

    @property
    def partitions(self) -> list[str]:
        return sorted(self._state["writes"])

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of `rows`."""
        partition_value = (
            self.layout.value().cast("string") if self.layout else F.lit("")
        )
        return sorted(
            row[0] for row in rows.select(partition_value).distinct().collect()
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        selected = set(self.partitions).intersection(
            self.partitions if partitions is None else partitions
        )
        return read_parquet(
            self.spark,
            [f"{self.path}/{self._folder(name)}" for name in sorted(selected)],
            self.schema,
        )

    def overwrite(
        self, rows: DataFrame | None, properties: Mapping | None = None
    ) -> None:
        self.replace(self.partitions, rows, properties)

    def append(self, rows: DataFrame, properties: Mapping | None = None) -> None:
        self.replace([], rows, properties)

    def replace(
        self,
        partitions: Iterable[str],
        rows: DataFrame | None,
        properties: Mapping | None = None,
    ) -> None:
        """Drop `partitions`, append `rows` to their own partitions and update the properties in a single commit."""
        if not self.exists and self._visible(""):
            raise FileExistsError(
                f"{self.path} holds other files, which would mix with a new table's"
            )
        dropped = set(self.partitions).intersection(partitions)
        write_counts = Counter(
            {
                name: count
                for name, count in self._state["writes"].items()
                if name not in dropped
            }
        )
        if write_counts:
            check_columns(self.stored_schema, self.schema)

        replaced_dir = f"_replaced/{uuid.uuid4().hex}"
        moves = [
            (entry, f"{replaced_dir}/{entry}")
            for name in sorted(dropped)
            for entry in self._entries("", name)
        ]
        if rows is not None:
            staging_dir = self.stage(rows)
            for name in (
                [entry.partition("=")[2] for entry in self._visible(staging_dir)]
                if self.layout
                else [""]
            ):
                moves += [
                    (f"{staging_dir}/{entry}", entry)
                    for entry in self._entries(
                        staging_dir, name, singly=name in write_counts
                    )
                ]
                write_counts[name] += 1
        state = {
            "version": self._state["version"] + 1,
            "properties": {**self.properties, **(properties or {})},
            "writes": write_counts,
            "moves": moves,
            "schema": self.schema.jsonValue(),
        }
        state_json = json.dumps(state, indent=1)
        files.write_text_atomically(
            self.spark, self._version_file(state["version"]), state_json
        )
        self._state = json.loads(state_json)

        files.create_owned_folder(self.spark, f"{self.path}/{replaced_dir}")
        self._finish_moves()
        for folder in [replaced_dir] if rows is None else [replaced_dir, staging_dir]:
            files.clean_up_owned_folder(self.spark, f"{self.path}/{folder}")

    def stage(self, rows: DataFrame) -> str:
        """Write `rows` to a staging directory and return its path relative to the table root."""
        staging_dir = f"_staged/{uuid.uuid4().hex}"
        rows = conform_to_schema(rows, self.schema)
        writer = rows.write
        if self.layout:
            # Rebalancing coalesces small partitions and splits large ones, so one task does not bottleneck the write.
            partition_col = self.layout.partition
            cluster_key = (self.layout.cluster or self.layout.value)()
            output_df = rows.withColumns(
                {partition_col: self.layout.value(), "_cluster": cluster_key}
            )
            output_df = (
                output_df.hint("rebalance", "_cluster")
                if self.layout.rebalance
                else output_df
            ).drop("_cluster")
            writer = output_df.sortWithinPartitions(
                partition_col, self.layout.order
            ).write.partitionBy(partition_col)
        # Spark's default timestamp encoding has no statistics, so scans could not use the sort for data skipping.
        with (
            files.filling_own_folder(self.spark, f"{self.path}/{staging_dir}"),
            setting(
                rows.sparkSession,
                "spark.sql.parquet.outputTimestampType",
                "TIMESTAMP_MICROS",
            ),
        ):
            writer.mode("append").parquet(
                f"{self.path}/{staging_dir}", compression="zstd"
            )
        return staging_dir

    def compact(self, max_writes: int = 50) -> None:
        """Compact partitions that have accumulated files from more than `max_writes` writes."""
        fragmented = [
            name for name, count in self._state["writes"].items() if count > max_writes
        ]
        if fragmented:
            self.replace(fragmented, self.read(fragmented))

    def superseded(self) -> list[str]:
        """List the directories that hold replaced data or incomplete writes."""
        parents = [f"{self.path}/{parent}" for parent in ("_replaced", "_staged")]
        return [
            f"{parent}/{name}"
            for parent in parents
            for name in files.list_folder(self.spark, parent)
        ]

    def purge(self) -> list[str]:
        """Delete files left by this run's failed writes and return the superseded directories of other runs.

        Must not be called while any job in this application is writing to the table.
        """
        for folder in self.superseded():
            files.clean_up_owned_folder(self.spark, folder)
        return self.superseded()

    def _folder(self, partition: str) -> str:
        return f"{self.layout.partition}={partition}/" if self.layout else ""

    def _entries(self, root: str, partition: str, singly: bool = False) -> list[str]:
        """List the paths to move for a partition: its directory, or its files if `singly` is set or unpartitioned."""
        folder = self._folder(partition)
        return (
            [folder]
            if folder and not singly
            else [folder + name for name in self._visible(f"{root}/{folder}")]
        )

    def _visible(self, folder: str) -> list[str]:
        return [
            name
            for name in files.list_folder(self.spark, f"{self.path}/{folder}")
            if name[0] not in "._"
        ]

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"

    def _finish_moves(self) -> None:
        for source, target in self._state["moves"]:
            files.move_once(
                self.spark, f"{self.path}/{source}", f"{self.path}/{target}"
            )
        with contextlib.suppress(FileExistsError):
            files.write_text_atomically(
                self.spark, f"{self._version_file(self._state['version'])}.done", ""
            )


class MonthlyTable(Table):
    """A table partitioned by the UTC month of a time column and clustered on that column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str = "start_time",
    ):
        super().__init__(spark, path, schema, monthly_layout(time))
        self.time = time

    def read_days(self, days: DateRange) -> DataFrame:
        return self.read(filter(days.touch, self.partitions)).filter(
            days.hold(self.time)
        )

    def replace_days(
        self, days: DateRange, rows: DataFrame, properties: Mapping | None = None
    ) -> None:
        """Overwrite the date range `days` with `rows`, clearing days that have no new rows.

        Only the monthly partitions that overlap the range are rewritten. Input rows outside the range are ignored.
        """
        months = list(filter(days.touch, self.partitions))
        retained_df = self.read(months).filter(~days.hold(self.time))
        check_columns(rows.schema, self.schema)
        self.replace(
            months,
            rows.filter(days.hold(self.time)).unionByName(retained_df),
            properties,
        )


def purge_table(spark: SparkSession, path: str) -> list[str]:
    """Run `Table.purge` on the table at `path`."""
    return Table(spark, path, StructType()).purge()


def read_parquet(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame with `schema` if there are none."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return (
        spark.range(0)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )
