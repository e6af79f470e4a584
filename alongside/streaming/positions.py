"""Streaming jobs that maintain the position and traffic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alongside.operators.lines import (
    DECODED_POSITIONS,
    QUARANTINED_LINES,
    decode_positions,
    split_decoded,
)
from alongside.operators.positions import filter_usable_reports
from alongside.schemas import INT, LONG, TIME, required, schema_of
from alongside.sources.table import Table, daily_layout
from alongside.streaming.changes import KeyedTable, UpsertJob
from alongside.streaming.job import (
    MicroBatch,
    StreamJob,
    WindowedJob,
    filter_on_time_reports,
)

LATEST_POSITIONS = schema_of(
    *DECODED_POSITIONS,
    required("reports", LONG, "Usable reports of the segment so far."),
)

CELL_TRAFFIC = schema_of(
    required("window_start", TIME, "Start of the window of one hour."),
    required("lat_cell", INT, "Latitude in tenths of a degree, taken down."),
    required("lon_cell", INT, "Longitude in tenths of a degree, taken down."),
    required("reports", LONG, "Reports received on time, repeats included."),
    required("segments", LONG, "Distinct segments among them."),
    required("slow_segments", LONG, "Segments with a report at under two knots."),
)


class JsonLinesIngest(StreamJob):
    """Decode JSON lines into a deduplicated position table and quarantine invalid lines.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the state of streaming deduplication.
    Instead, new records are deduplicated against the existing records in their daily partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Table(
            spark, f"{folder}/positions", DECODED_POSITIONS, daily_layout("ts")
        )
        self.quarantine = Table(
            spark,
            f"{folder}/quarantine",
            QUARANTINED_LINES,
            daily_layout("received_at"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return decode_positions(stream_df)

    def store(self, batch: MicroBatch) -> None:
        valid_df, invalid_df = split_decoded(batch.rows)
        batch.append_new(self.table, valid_df)
        batch.append(self.quarantine, invalid_df)


class LatestPositions(UpsertJob):
    """Maintain the latest position of each segment. Late reports are counted but never overwrite newer ones."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/latest", LATEST_POSITIONS, ["seg_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_report = F.max(
            F.struct("ts", "received_at", "lat", "lon", "speed", "course")
        )
        segments_df = (
            filter_usable_reports(stream_df)
            .groupBy("seg_id")
            .agg(latest_report.alias("newest"), F.count("*").alias("reports"))
        )
        return segments_df.select("seg_id", "newest.*", "reports").drop("received_at")

    def store(self, batch: MicroBatch) -> None:
        self.table.upsert(batch, batch.rows)


class CellTraffic(WindowedJob):
    """Count reports, segments and slow segments per 0.1-degree cell in one-hour windows sliding every 30 minutes.

    State holds one row per window, cell and segment, which gives exact distinct counts without collecting a set.
    """

    columns = ("window", "lat_cell", "lon_cell", "seg_id", "reports", "min_speed")
    slow_knots = 2

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Table(
            spark, f"{folder}/traffic", CELL_TRAFFIC, daily_layout("window_start")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        cell_cols = {
            f"{axis}_cell": F.floor(F.col(axis) * 10).cast("int")
            for axis in ("lat", "lon")
        }
        window = F.window("ts", "1 hour", "30 minutes")
        grouped = (
            filter_on_time_reports(stream_df)
            .withColumns(cell_cols)
            .groupBy(window, *cell_cols, "seg_id")
        )
        return grouped.agg(F.count("*"), F.min("speed")).toDF(*self.columns)

    def store(self, batch: MicroBatch) -> None:
        traffic_df = batch.rows.groupBy(
            F.col("window.start").alias("window_start"), "lat_cell", "lon_cell"
        ).agg(
            F.sum("reports").alias("reports"),
            F.count("*").alias("segments"),
            F.count_if(F.col("min_speed") < self.slow_knots).alias("slow_segments"),
        )
        batch.append(self.table, traffic_df)
