WITH monitored AS MATERIALIZED (WITH feed AS (FROM vms_positions) FROM ($_points)),
close AS (
    SELECT a.seg_id AS vms_seg_id, b.seg_id AS ais_seg_id, haversine_km(a.true_lat, a.true_lon, b.lat, b.lon) AS km
    FROM monitored a JOIN ($resample_tracks_corrected) b USING (ts)
    WHERE km <= 0.5),
scores AS (SELECT vms_seg_id, ais_seg_id, count(*) AS points, avg(km) AS mean_distance_km FROM close GROUP BY ALL),
best AS (
    SELECT *, lead(points) OVER w AS next_points FROM scores
    WINDOW w AS (PARTITION BY vms_seg_id ORDER BY points DESC, ais_seg_id) QUALIFY row_number() OVER w = 1)
SELECT vms_seg_id, grid_points, ais_seg_id, coalesce(points, 0) AS close_points, mean_distance_km,
    coalesce(next_points, 0) AS runner_up_points
FROM (
    SELECT seg_id AS vms_seg_id, count(*) AS grid_points FROM monitored GROUP BY ALL) LEFT JOIN best USING (vms_seg_id)
