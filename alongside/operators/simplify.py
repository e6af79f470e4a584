"""Simplify tracks with the Douglas-Peucker algorithm, using time-synchronized distance as the error metric."""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alongside.functions.geo import EARTH_RADIUS_KM, haversine_km, unwrap_longitude
from alongside.functions.times import DAY, micros_between, period_index
from alongside.operators.skew import allow_skew_split
from alongside.sources.scratch import IterationState, materialize

# Maximum number of fixes that a task holds in memory for one span (about 100 MB).
MAX_SPAN_FIXES = 1_000_000

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIX_COLUMNS = ("seg_id", "ts", "lat", "lon")
_SPAN_KEYS = ["seg_id", "span"]


def simplify(
    fixes: DataFrame, tolerance_km: float = 0.1, max_span_fixes: int = MAX_SPAN_FIXES
) -> DataFrame:
    """Return a subset of fixes whose linear interpolation is within `tolerance_km` of every dropped fix.

    A *span* is the run of fixes between two retained fixes, initially a segment's UTC day. The fix with the largest
    error is retained and splits its span, until all errors are within tolerance. Spans too large for one task are
    split with joins and aggregations, and the rest in memory; both paths give the same result.
    """
    state = IterationState(fixes.sparkSession)
    pending = state.store(
        fixes.select(*_FIX_COLUMNS, (period_index("ts", DAY) * DAY).alias("span"))
    )
    vertex = F.struct("ts", "lat", "lon")
    results = []
    while True:
        span_sizes = pending.groupBy(*_SPAN_KEYS).count()
        long_spans = allow_skew_split(
            span_sizes.filter(F.col("count") > max(max_span_fixes, 2))
        )
        if long_spans.isEmpty():
            results.append(_simplify_partitions(pending, tolerance_km))
            break
        long_span_fixes = pending.join(long_spans, _SPAN_KEYS, "left_semi")
        endpoints = materialize(
            long_span_fixes.groupBy(*_SPAN_KEYS).agg(
                F.min(vertex).alias("first"), F.max(vertex).alias("last")
            )
        )
        results.append(
            materialize(
                _simplify_partitions(
                    pending.join(endpoints, _SPAN_KEYS, "left_anti"), tolerance_km
                )
            )
        )
        results.append(endpoints.select("seg_id", F.inline(F.array("first", "last"))))
        pending = state.store(
            _split_at_max_error(pending.join(endpoints, _SPAN_KEYS), tolerance_km)
        )
    # Deduplicate, because the split point of a long span is an endpoint of both halves.
    return (
        results[0]
        if len(results) == 1
        else functools.reduce(DataFrame.unionByName, results).distinct()
    )


def _split_at_max_error(fixes: DataFrame, tolerance_km: float) -> DataFrame:
    """Split each span in two at its maximum-error fix. Spans already within tolerance are dropped."""
    fraction = micros_between("first.ts", "ts") / micros_between("first.ts", "last.ts")
    lat = F.col("first.lat") + fraction * (F.col("last.lat") - F.col("first.lat"))
    lon = F.col("first.lon") + fraction * (
        unwrap_longitude("last.lon", "first.lon") - F.col("first.lon")
    )
    max_error_fix = F.min(
        F.struct((-haversine_km("lat", "lon", lat, lon)).alias("negated_error"), "ts")
    )
    split_points = (
        fixes.filter(
            (F.col("first.ts") < F.col("ts")) & (F.col("ts") < F.col("last.ts"))
        )
        .groupBy(*_SPAN_KEYS)
        .agg(max_error_fix.alias("worst"))
        .filter(-F.col("worst.negated_error") > tolerance_km)
    )
    subspan_ids = F.array(
        F.when(F.col("ts") <= F.col("worst.ts"), F.col("span")),
        F.when(F.col("ts") >= F.col("worst.ts"), F.unix_micros("worst.ts")),
    )
    return fixes.join(allow_skew_split(split_points), _SPAN_KEYS).select(
        *_FIX_COLUMNS, F.explode(F.array_compact(subspan_ids)).alias("span")
    )


def _simplify_partitions(fixes: DataFrame, tolerance_km: float) -> DataFrame:
    sorted_fixes = fixes.repartition(*_SPAN_KEYS).sortWithinPartitions(
        *_SPAN_KEYS, "ts"
    )
    return sorted_fixes.mapInArrow(
        functools.partial(_simplify_batches, tolerance_km=tolerance_km),
        fixes.select(*_FIX_COLUMNS).schema,
    )


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance_km: float
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_span(batches):
        time = table["ts"].cast(pa.int64()).to_numpy()
        lat = table["lat"].to_numpy()
        lon = table["lon"].to_numpy()
        start_mask = _span_starts(table)
        keep_mask = _refine_keep_mask(
            start_mask | np.roll(start_mask, -1), time, lat, lon, tolerance_km
        )
        yield from table.select(_FIX_COLUMNS).filter(keep_mask).to_batches()


def _rebatch_by_span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that contain only complete spans."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        start_indices = np.flatnonzero(_span_starts(batch))
        if len(start_indices) > 1:
            yield pa.Table.from_batches([*buffer, batch[: start_indices[-1]]])
            buffer, batch = [], batch[start_indices[-1] :]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _span_starts(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    start_mask = np.ones(len(rows), dtype=bool)
    key_changes = [pc.not_equal(rows[key][1:], rows[key][:-1]) for key in _SPAN_KEYS]
    start_mask[1:] = pc.or_(*key_changes).to_numpy(zero_copy_only=False)
    return start_mask


def _refine_keep_mask(
    keep_mask: np.ndarray,
    time: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    tolerance_km: float,
) -> np.ndarray:
    """Add split points to `keep_mask` in place, processing all pending spans in each vectorized pass."""
    pending = np.flatnonzero(~keep_mask)
    endpoints = np.flatnonzero(keep_mask)
    next_endpoint = np.searchsorted(endpoints, pending)
    first = endpoints[next_endpoint - 1]
    last = endpoints[next_endpoint]
    while len(pending):
        fraction = (time[pending] - time[first]) / (time[last] - time[first])
        delta_lon = lon[last] - lon[first]
        delta_lon -= 360 * np.sign(delta_lon) * (np.abs(delta_lon) > 180)
        interpolated = (
            lat[first] + fraction * (lat[last] - lat[first]),
            lon[first] + fraction * delta_lon,
        )
        error = _haversine_km(lat[pending], lon[pending], *interpolated)

        start_mask = np.diff(first, prepend=-1) != 0
        span_index = np.cumsum(start_mask) - 1
        offsets = np.flatnonzero(start_mask)
        max_error = np.maximum.reduceat(error, offsets)[span_index]
        split_index = np.minimum.reduceat(
            np.where(error == max_error, pending, len(keep_mask)), offsets
        )[span_index]
        needs_split = max_error > tolerance_km
        keep_mask[split_index[needs_split]] = True

        first = np.where(pending > split_index, split_index, first)
        last = np.where(pending < split_index, split_index, last)
        still_pending = needs_split & (pending != split_index)
        pending = pending[still_pending]
        first = first[still_pending]
        last = last[still_pending]
    return keep_mask


def _haversine_km(
    lat_1: np.ndarray, lon_1: np.ndarray, lat_2: np.ndarray, lon_2: np.ndarray
) -> np.ndarray:
    sin_half_dlat = np.sin(np.radians(lat_2 - lat_1) * 0.5)
    sin_half_dlon = np.sin(np.radians(lon_2 - lon_1) * 0.5)
    haversine = (
        sin_half_dlat**2
        + np.cos(np.radians(lat_1)) * np.cos(np.radians(lat_2)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine.clip(0, 1)))
