WITH feed AS (FROM ais_positions)
SELECT seg_id, ts, true_lat AS lat, true_lon AS lon, speed, point_density FROM ($_points)
