"""Distances, headings and grid cell codes on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from alongside.functions import ColumnOrName, column

# Stored results depend on these exact values.
EARTH_RADIUS_KM = 6371.0
KNOTS_PER_METRE_PER_SECOND = 1.94384
# Key of a 0.01-degree grid cell, formatted from its longitude and latitude.
GRIDCODE_FORMAT = "lon:%+07.2f_lat:%+07.2f"

FARTHEST_KM = math.pi * EARTH_RADIUS_KM
# A degree of latitude is 60 nautical miles, which takes 60 hours at one knot.
SECONDS_PER_DEGREE_AT_ONE_KNOT = 60 * 3600
# Lower bound on cos(latitude), so that dead reckoning stays finite at the poles.
MIN_PARALLEL_SCALE = 0.1


def haversine_km(
    lat_1: ColumnOrName, lon_1: ColumnOrName, lat_2: ColumnOrName, lon_2: ColumnOrName
) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(column(lat_2) - column(lat_1)) * 0.5)
    sin_half_dlon = F.sin(F.radians(column(lon_2) - column(lon_1)) * 0.5)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat_1)) * F.cos(
        F.radians(lat_2)
    ) * F.pow(sin_half_dlon, 2)
    has_coordinates = (
        column(lat_1) + column(lon_1) + column(lat_2) + column(lon_2)
    ).isNotNull()
    return F.when(
        has_coordinates,
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamp(haversine, 0.0, 1.0))),
    )


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a non-null value to [low, high]."""
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))


def cartesian_km(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> list[Column]:
    """Convert to Earth-centred x, y and z, which need no special handling at the poles or the antimeridian."""
    parallel_radius = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return [
        parallel_radius * F.cos(F.radians(lon)),
        parallel_radius * F.sin(F.radians(lon)),
        EARTH_RADIUS_KM * F.sin(F.radians(lat)),
    ]


def knots(distance_km: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Compute the average speed in knots from a distance and a duration."""
    return column(distance_km) * 1000 / column(seconds) * KNOTS_PER_METRE_PER_SECOND


def wrap_longitude(lon: Column) -> Column:
    """Wrap a longitude to [-180, 180). Values already in range are unchanged, with no loss of precision."""
    return lon - 360.0 * F.floor((F.floor(lon) + 180.0) / 360)


def unwrap_longitude(lon: ColumnOrName, reference_lon: ColumnOrName) -> Column:
    """Shift `lon` by 360 degrees if that brings it closer to `reference_lon`."""
    delta = column(lon) - column(reference_lon)
    return column(lon) + F.when(delta > 180, -360).when(delta < -180, 360).otherwise(0)


def dead_reckon(
    lat: ColumnOrName,
    lon: ColumnOrName,
    speed: ColumnOrName,
    heading_rad: ColumnOrName,
    seconds: Column,
) -> tuple[Column, Column]:
    """Extrapolate (lat, lon) by `seconds` (backwards if negative) on a fixed heading at `speed` knots."""
    distance_deg = column(speed) * seconds / SECONDS_PER_DEGREE_AT_ONE_KNOT
    parallel_scale = F.greatest(F.cos(F.radians(lat)), F.lit(MIN_PARALLEL_SCALE))
    return (
        column(lat) + distance_deg * F.cos(heading_rad),
        wrap_longitude(
            column(lon) + distance_deg * F.sin(heading_rad) / parallel_scale
        ),
    )


def circular_mean(angle_deg: ColumnOrName, weight: Column | float = 1.0) -> Column:
    """Aggregate angles into their weighted circular mean, in degrees from -180 to 180."""
    angle_rad = F.radians(angle_deg)
    return F.degrees(
        F.atan2(F.sum(F.sin(angle_rad) * weight), F.sum(F.cos(angle_rad) * weight))
    )


def valid_coordinates(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that latitude and longitude are in range. NaN is invalid because Spark orders it above every number."""
    return column(lat).between(-90.0, 90.0) & column(lon).between(-180.0, 180.0)


def gridcode(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Return the key of the nearest cell centre. It may contain '-000.00' or '+180.00', which no lookup table uses."""
    return F.format_string(GRIDCODE_FORMAT, lon, lat)


def normalized_gridcode(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Return the cell's canonical `gridcode`, so lookups match on the equator and at longitudes 0 and 180."""
    code = gridcode(clamp(lat, -89.99, 89.99), lon)
    return F.replace(
        F.replace(code, F.lit("-000.00"), F.lit("+000.00")),
        F.lit("+180.00"),
        F.lit("-180.00"),
    )
