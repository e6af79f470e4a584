WITH legs AS (
    SELECT *, lag(ts) OVER w AS previous_ts, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM ($dedupe_positions) WINDOW w AS (PARTITION BY seg_id ORDER BY ts)),
measured AS (
    SELECT seg_id, ts, previous_ts, haversine_km(lat0, lon0, lat, lon) AS distance_km,
        1.94384 * 1000 * distance_km / seconds_from(previous_ts, ts) AS implied_knots,
        distance_km > 1 AND implied_knots > 50 AS jumps
    FROM legs WHERE previous_ts IS NOT NULL)
SELECT * EXCLUDE (jumps), coalesce(lead(jumps) OVER (PARTITION BY seg_id ORDER BY ts), false) AS is_spike
FROM measured
QUALIFY jumps
