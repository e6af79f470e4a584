WITH feed AS (FROM ais_positions)
SELECT seg_id, ts, lat, lon, speed, point_density FROM ($_points) WHERE NOT extrapolated
