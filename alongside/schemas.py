"""Schemas of the tables that the library reads and writes, and schema validation helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampType()
DATE = DateType()
REAL = DoubleType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()


class SchemaError(ValueError):
    """Raised when a table's column names or types do not match the declared schema."""


def required(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, False, {"comment": comment})


def optional(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, True, {"comment": comment})


def schema_of(*fields: StructField) -> StructType:
    return StructType(list(fields))


POSITIONS = schema_of(
    optional("seg_id", TEXT, "Segment: one unbroken track of a transmitter."),
    optional("ssvid", TEXT, "Transmitter."),
    optional("ts", TIME, "Time of the report."),
    optional("lat", REAL, "Latitude in degrees."),
    optional("lon", REAL, "Longitude in degrees."),
    optional("speed", REAL, "Speed over ground in knots."),
    optional("course", REAL, "Course over ground in degrees, clockwise from north."),
)
RECEIVED_POSITIONS = schema_of(
    *POSITIONS, optional("received_at", TIME, "Arrival of the report.")
)
BROADCAST_POSITIONS = schema_of(
    *RECEIVED_POSITIONS,
    optional("receiver_type", TEXT, "Kind of station that heard the report."),
)

POSITION_LINES = schema_of(
    required("line_id", LONG, "Number of the line at the relay."),
    required("received_at", TIME, "Arrival of the line."),
    optional("payload", TEXT, "One report as a JSON object or array."),
)

_ENCOUNTER_MEASURES = (
    required(
        "encounter_id", TEXT, "Hash of the two sides' segments and the start time."
    ),
    required(
        "start_time", TIME, "First grid instant at which the two were together (UTC)."
    ),
    required(
        "end_time", TIME, "Last grid instant at which the two were together (UTC)."
    ),
    required(
        "mean_latitude",
        REAL,
        "Average latitude over the meeting; it need not lie on either track.",
    ),
    required(
        "mean_longitude",
        REAL,
        "Circular average longitude over the meeting, from -180 to 180.",
    ),
    required(
        "median_distance_km", REAL, "Typical separation of the two sides in kilometres."
    ),
    required(
        "median_speed_knots",
        REAL,
        "Typical speed between successive grid points in knots.",
    ),
    required("start_lat", REAL, "Latitude at the start time."),
    required("start_lon", REAL, "Longitude at the start time."),
    required("end_lat", REAL, "Latitude at the end time."),
    required("end_lon", REAL, "Longitude at the end time."),
)
_POINT_COUNT = (
    "Grid points of side {}, each weighted by how densely real reports support it."
)

RAW_ENCOUNTERS = schema_of(
    *_ENCOUNTER_MEASURES,
    required(
        "vessel_1_seg_id", TEXT, "Segment whose track gives the places and the speed."
    ),
    required("vessel_1_point_count", LONG, _POINT_COUNT.format(1)),
    required("vessel_2_seg_id", TEXT, "Segment that stayed close to it."),
    required("vessel_2_point_count", LONG, _POINT_COUNT.format(2)),
)

ENCOUNTERS = schema_of(
    *_ENCOUNTER_MEASURES,
    required("vessel_1_id", TEXT, "The vessel with the bytewise smaller id."),
    required(
        "vessel_1_seg_ids",
        ArrayType(TEXT),
        "Segments of vessel 1 in the meeting, sorted.",
    ),
    required("vessel_1_point_count", LONG, _POINT_COUNT.format(1)),
    required("vessel_2_id", TEXT, "The other vessel."),
    required(
        "vessel_2_seg_ids",
        ArrayType(TEXT),
        "Segments of vessel 2 in the meeting, sorted.",
    ),
    required("vessel_2_point_count", LONG, _POINT_COUNT.format(2)),
)
# Unique key of an encounter. `encounter_id` is not unique: a segment assigned to two vessels duplicates it.
ENCOUNTER_KEY = ("vessel_1_id", "vessel_2_id", "start_time")

NEIGHBOR_COUNTS = schema_of(
    required("seg_id", TEXT, "Segment."),
    required("ts", TIME, "Grid instant."),
    required(
        "neighbor_count", LONG, "Other segments within the radius at that instant."
    ),
)

SEGMENT_MAP = schema_of(
    required("seg_id", TEXT, "Segment, without the prefix of its feed."),
    optional("vessel_id", TEXT, "Vessel that the segment is assigned to."),
)
SEGMENT_INFO = schema_of(
    SEGMENT_MAP["seg_id"],
    required("feed", TEXT, "Feed that the segment comes from."),
    POSITIONS["ssvid"],
    SEGMENT_MAP["vessel_id"],
)

SEGMENT_CHANGES = schema_of(
    required("change_id", LONG, "Number of the change."),
    required("seg_id", TEXT, "Segment that is reassigned."),
    optional("vessel_id", TEXT, "Its new vessel; null withdraws the assignment."),
    required("changed_at", TIME, "Time of the change."),
)

BAD_SEGMENTS = schema_of(required("seg_id", TEXT, "Segment rejected as noise."))

SPATIAL_MEASURES = schema_of(
    required("gridcode", TEXT, "Centre of a cell of 0.01 degrees."),
    optional(
        "distance_from_shore_m", REAL, "Metres to the shore; zero or less on land."
    ),
    required("distance_from_port_m", REAL, "Metres to the nearest port."),
)

RASTER_STRIPS = schema_of(
    required("strip_id", LONG, "Number of the strip."),
    required("layer", TEXT, "Raster that the strip belongs to."),
    required("row_idx", INT, "Raster row, counted from the north."),
    required("first_col", INT, "Column of the first value, counted from the west."),
    required("cells", ArrayType(REAL), "Values from the first column eastwards."),
)

MASK_ROWS = schema_of(
    RASTER_STRIPS["layer"],
    RASTER_STRIPS["row_idx"],
    required(
        "flip_cols",
        ArrayType(INT),
        "Columns whose state differs from the one before, ascending.",
    ),
    required("masked_cells", LONG, "Masked cells in the row."),
)

VESSEL_REGISTRY = schema_of(
    required("record_id", LONG, "Number of the record."),
    required("vessel_id", TEXT, "Vessel."),
    POSITIONS["ssvid"],
    required(
        "valid_from",
        TIME,
        "The record holds from this time until the vessel's next one.",
    ),
    optional("shipname", TEXT, "Name."),
    optional("flag", TEXT, "Country code."),
    optional("vessel_class", TEXT, "Kind of vessel."),
    optional("length_m", REAL, "Length in metres."),
    optional("watchlisted", FLAG, "Whether the vessel is under observation."),
    optional("remarks", TEXT, "Free text."),
)

PORTS = schema_of(
    required("port_id", LONG, "Number of the port."),
    optional("port_name", TEXT, "Name."),
    optional("country", TEXT, "Country code."),
    required("lat", REAL, "Latitude in degrees."),
    required("lon", REAL, "Longitude in degrees."),
)

_VERTEX = schema_of(StructField("lon", REAL), StructField("lat", REAL))
SEA_ZONES = schema_of(
    required("zone_id", LONG, "Number of the zone."),
    optional("zone_name", TEXT, "Name."),
    optional("zone_kind", TEXT, "'economic', 'management' or 'reserve'."),
    required(
        "ring", ArrayType(_VERTEX), "Closed outline in the longitude-latitude plane."
    ),
)


def check_columns(
    actual: StructType, expected: StructType, *, allow_extra: bool = False
) -> None:
    """Raise `SchemaError` unless `actual` has the expected column names and types, in any order."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if not allow_extra:
        errors += [
            f"{name} is not declared"
            for name in actual_types
            if name not in expected_types
        ]
    if errors:
        raise SchemaError("; ".join(errors))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply the column order and column comments of `schema` to `df`.

    A schema mismatch raises immediately. A null in a required column fails the job at execution time.
    """
    check_columns(df.schema, schema)
    return df.select(
        [
            _assert_not_null(field).alias(field.name, metadata=field.metadata)
            for field in schema
        ]
    )


def _assert_not_null(field: StructField) -> Column:
    if field.nullable:
        return F.col(field.name)
    return F.coalesce(
        field.name, F.raise_error(f"required column {field.name} is null")
    )
