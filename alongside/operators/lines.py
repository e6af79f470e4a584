"""Parse and validate position reports in JSON Lines format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alongside.functions.geo import valid_coordinates
from alongside.functions.times import from_epoch_seconds
from alongside.schemas import POSITION_LINES, POSITIONS, REAL, TEXT, required, schema_of
from alongside.sources.json_lines import decode_lines

# Field order matches the element order of a line encoded as a JSON array.
LINE_SCHEMA = schema_of(
    required("id", TEXT, "Segment."),
    required("timestamp", REAL, "Time of the report in epoch seconds."),
    required("lat", REAL, "Latitude in degrees."),
    required("lon", REAL, "Longitude in degrees."),
    POSITIONS["speed"],
    POSITIONS["course"],
)
DECODED_POSITIONS = schema_of(*[field for field in POSITIONS if field.name != "ssvid"])
QUARANTINED_LINES = schema_of(
    *POSITION_LINES, required("status", TEXT, "Why the line cannot be used.")
)

# 2100-01-01 UTC. Larger timestamps are most likely in milliseconds instead of seconds.
MAX_EPOCH_SECONDS = 4_102_444_800


def decode_positions(lines: DataFrame) -> DataFrame:
    """Parse `payload`, adding `status` and the `DECODED_POSITIONS` columns, which are null unless status is 'ok'.

    Well-formed lines with invalid coordinates or a timestamp outside 1970 to 2099 are marked 'out_of_range'.
    """
    epoch_seconds = F.col("timestamp")
    in_range = (
        valid_coordinates() & (epoch_seconds >= 0) & (epoch_seconds < MAX_EPOCH_SECONDS)
    )
    validated = decode_lines(lines, "payload", LINE_SCHEMA).withColumn(
        "status", F.when(~in_range, "out_of_range").otherwise(F.col("status"))
    )
    derived_columns = {"seg_id": F.col("id"), "ts": from_epoch_seconds(epoch_seconds)}
    decoded_columns = [
        F.when(F.col("status") == "ok", derived_columns.get(name, F.col(name))).alias(
            name
        )
        for name in DECODED_POSITIONS.names
    ]
    return validated.select(*lines.columns, "status", *decoded_columns)


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `decode_positions` into valid records and quarantined lines."""
    is_valid = F.col("status") == "ok"
    return decoded.filter(is_valid).select(DECODED_POSITIONS.names), decoded.filter(
        ~is_valid
    ).select(QUARANTINED_LINES.names)
