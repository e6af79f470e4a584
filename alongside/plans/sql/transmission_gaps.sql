SELECT vessel_id, lag(ts) OVER w AS off_time, ts AS on_time, lag(lat) OVER w AS off_lat, lag(lon) OVER w AS off_lon,
    lat AS on_lat, lon AS on_lon, step_seconds / 3600 AS gap_hours, step_km AS distance_km,
    seg_id <> lag(seg_id) OVER w AS new_segment
FROM ($vessel_tracks)
WINDOW w AS (PARTITION BY vessel_id ORDER BY ts)
QUALIFY step_seconds >= 14400
