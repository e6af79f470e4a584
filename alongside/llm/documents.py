"""Helpers for the document keys and text spans used in reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build the (doc_id, text_hash) join key for a document.

    The hash distinguishes texts that share an id. Using a struct keeps the join null-safe when the id is null.
    """
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return (key, row), nesting all input columns in `row` to avoid name collisions with an operator's columns."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Return (key, data), where `data` is the text as UTF-8 bytes."""
    return docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )


def select_keys(report: DataFrame) -> DataFrame:
    return report.select(F.struct("doc_id", "text_hash").alias("key"))


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate (key, start, end) rows into one row per key with sorted, merged `spans` and any extra aggregates.

    Ends are exclusive, and both overlapping and adjacent spans are merged. Starts and ends are sorted independently:
    there is a gap wherever the next start exceeds the current end, so merging is linear in the number of spans.
    """
    raw_spans = F.col("found")
    starts = F.col("starts")
    ends = F.col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return (
        spans.groupBy("key")
        .agg(F.collect_set(F.struct("start", "end")).alias("found"), *aggregates)
        .withColumns(
            {
                "starts": F.sort_array(raw_spans["start"]),
                "ends": F.sort_array(raw_spans["end"]),
            }
        )
        .withColumn(
            "spans",
            F.zip_with(
                merged_starts,
                merged_ends,
                lambda a, b: F.struct(a.alias("start"), b.alias("end")),
            ),
        )
        .drop("found", "starts", "ends")
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
