WITH feed AS (FROM ais_positions),
places AS MATERIALIZED (
    SELECT *, make_timestamptz(epoch_us(ts) // 600000000 * 600000000) AS window_start FROM ($_on_time)
    QUALIFY row_number() OVER (PARTITION BY seg_id, window_start ORDER BY ts DESC, lat DESC, lon DESC) = 1)
SELECT window_start, a.seg_id AS seg_id_1, b.seg_id AS seg_id_2, haversine_km(a.lat, a.lon, b.lat, b.lon) AS distance_km
FROM places a JOIN places b USING (window_start)
WHERE a.seg_id < b.seg_id AND abs(a.lat - b.lat) < 0.01 AND distance_km <= 0.5
