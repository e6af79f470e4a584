"""Point-in-polygon joins against zones, using the even-odd rule on planar longitude-latitude coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alongside.operators.intervals import with_span_id
from alongside.sources.scratch import materialize

# Index tiles are short in latitude to limit the edges per tile, and wide in longitude to limit the tile count.
BANDS_PER_DEGREE = 4
TILE_WIDTH_DEGREES = 32
# Exceeds the floating-point error in the longitude at which an edge crosses a given latitude.
TOLERANCE_DEGREES = 1e-9


def build_zone_index(zones: DataFrame) -> DataFrame:
    """Build and materialize a spatial index of each zone's `ring` for `join_zones`.

    Within a latitude band, edges with overlapping longitude ranges are merged into spans. Each gap between spans
    is entirely inside or entirely outside the zone. An index entry covers one span, plus the gap to its east if
    that is inside. Points in a gap need no edge test, and points in a span are tested only against its edges.
    """
    edge_count = F.size("ring") - 1
    band_keys = ["zone_id", "zone_kind", "band"]
    endpoints = [
        F.struct(f"{endpoint}.lat", f"{endpoint}.lon") for endpoint in ("tail", "head")
    ]
    edges = (
        zones.filter(edge_count > 0)
        .withColumns(
            {
                "tail": F.slice("ring", 1, edge_count),
                "head": F.slice("ring", 2, edge_count),
            }
        )
        .select("zone_id", "zone_kind", F.inline(F.arrays_zip("tail", "head")))
        .withColumns({"south": F.least(*endpoints), "north": F.greatest(*endpoints)})
        .withColumn(
            "band",
            F.explode(
                F.sequence(_lat_band(F.col("south.lat")), _lat_band(F.col("north.lat")))
            ),
        )
    )
    west = F.least("south.lon", "north.lon") - TOLERANCE_DEGREES
    east = F.greatest("south.lon", "north.lon") + TOLERANCE_DEGREES
    band_min_lat = F.col("band") / BANDS_PER_DEGREE
    span_window = Window.partitionBy(*band_keys).orderBy("span")
    index_entries = (
        with_span_id(edges, band_keys, west, east, gap=0)
        .groupBy(*band_keys, "span")
        .agg(
            F.collect_list(F.struct("south", "north")).alias("edges"),
            F.min(west).alias("west"),
            F.max(east).alias("east"),
            F.count_if(
                (F.col("south.lat") <= band_min_lat)
                & (band_min_lat < F.col("north.lat"))
            ).alias("crossings"),
        )
        .withColumn("inside_beyond", F.sum("crossings").over(span_window) % 2 == 1)
        .withColumn(
            "until",
            F.when(F.col("inside_beyond"), F.lead("west").over(span_window)).otherwise(
                F.col("east")
            ),
        )
        .withColumn(
            "tile",
            F.explode(F.sequence(_lon_tile(F.col("west")), _lon_tile(F.col("until")))),
        )
    )
    return materialize(index_entries.drop("span", "crossings"))


def join_zones(
    points: DataFrame,
    zone_index: DataFrame,
    lat_col: str = "lat",
    lon_col: str = "lon",
    how: str = "inner",
) -> DataFrame:
    """Join each point to every zone containing it, adding `zone_id` and `zone_kind`. `how` is 'inner' or 'left'.

    A point is inside if an odd number of edges cross its latitude strictly east of it. An edge includes its
    southern endpoint and excludes its northern one, so a ray through a vertex is counted once.
    """
    y, x = F.col(lat_col), F.col(lon_col)

    def intersects_ray(edge: Column) -> Column:
        south, north = edge["south"], edge["north"]
        crossing_lon = south["lon"] + (y - south["lat"]) * (
            north["lon"] - south["lon"]
        ) / (north["lat"] - south["lat"])
        return (south["lat"] <= y) & (y < north["lat"]) & (crossing_lon > x)

    has_odd_crossings = F.size(F.filter("edges", intersects_ray)) % 2 == 1
    join_conditions = [
        F.col("band") == _lat_band(y),
        F.col("tile") == _lon_tile(x),
        (F.col("west") <= x) & (x < F.col("until")),
        (x >= F.col("east")) | (has_odd_crossings != F.col("inside_beyond")),
    ]
    return points.join(zone_index, join_conditions, how).select(
        *points.columns, "zone_id", "zone_kind"
    )


def _lat_band(lat: Column) -> Column:
    return F.floor(lat * BANDS_PER_DEGREE)


def _lon_tile(lon: Column) -> Column:
    return F.floor(lon / TILE_WIDTH_DEGREES)
