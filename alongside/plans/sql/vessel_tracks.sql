WITH owners AS (
    SELECT seg_id, min(vessel_id) AS vessel_id FROM segment_info
    WHERE feed = 'ais' AND vessel_id IS NOT NULL AND seg_id NOT IN (FROM bad_segments) GROUP BY seg_id),
chosen AS (
    SELECT vessel_id, ts, seg_id, lat, lon, speed FROM ($dedupe_positions) JOIN owners USING (seg_id)
    QUALIFY seg_id = min(seg_id) OVER (PARTITION BY vessel_id, ts))
SELECT vessel_id, ts, seg_id, lat, lon, speed,
    if(ts0 IS NULL, NULL, haversine_km(lat0, lon0, lat, lon)) AS step_km, seconds_from(ts0, ts) AS step_seconds
FROM (
    SELECT *, lag(ts) OVER w AS ts0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM chosen WINDOW w AS (PARTITION BY vessel_id ORDER BY ts))
