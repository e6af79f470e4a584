-- The raw encounters among `points` for each row of `rules` (radius_m, max_rank, min_minutes).
WITH close AS (SELECT * FROM ($_neighbors) JOIN rules ON distance_km <= radius_m / 1000 AND neighbor_rank <= max_rank),
steps AS (SELECT seg_id, ts, lag(ts) OVER w AS ts0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
    FROM points WINDOW w AS (PARTITION BY seg_id, day ORDER BY ts)),
marked AS (
    SELECT *, coalesce(ts0 = lag(ts) OVER (PARTITION BY radius_m, min_minutes, seg_id, neighbor_seg_id ORDER BY ts),
        false)
        AS continues
    FROM close JOIN steps USING (seg_id, ts)),
runs AS (
    SELECT *, max(if(continues, NULL, ts))
        OVER (PARTITION BY radius_m, min_minutes, seg_id, neighbor_seg_id ORDER BY ts)
        AS start_time
    FROM marked)
SELECT radius_m, min_minutes, id_of(seg_id, neighbor_seg_id, start_time) AS encounter_id,
    start_time, max(ts) AS end_time, avg(lat) AS mean_latitude,
    degrees(atan2(avg(sin(radians(lon))), avg(cos(radians(lon))))) AS mean_longitude,
    median(distance_km) AS median_distance_km,
    1.94384 * median(1000 * haversine_km(lat0, lon0, lat, lon) / seconds_from(ts0, ts)) FILTER (continues)
        AS median_speed_knots,
    arg_min(lat, ts) AS start_lat, arg_min(lon, ts) AS start_lon, arg_max(lat, ts) AS end_lat,
    arg_max(lon, ts) AS end_lon,
    seg_id AS vessel_1_seg_id, round_even(sum(point_density::DECIMAL(9, 2)), 0)::BIGINT AS vessel_1_point_count,
    neighbor_seg_id AS vessel_2_seg_id, round_even(sum(neighbor_density::DECIMAL(9, 2)), 0)::BIGINT
        AS vessel_2_point_count
FROM runs
GROUP BY radius_m, min_minutes, seg_id, neighbor_seg_id, start_time
HAVING minutes_from(start_time, end_time) >= min_minutes
