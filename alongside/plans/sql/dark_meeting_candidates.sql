WITH gaps AS MATERIALIZED ($transmission_gaps)
SELECT a.vessel_id AS vessel_1_id, b.vessel_id AS vessel_2_id, a.off_time AS off_time_1, b.off_time AS off_time_2,
    (epoch_us(least(a.on_time, b.on_time)) - epoch_us(greatest(a.off_time, b.off_time))) / 60e6 AS overlap_minutes,
    haversine_km(a.off_lat, a.off_lon, b.off_lat, b.off_lon) AS off_distance_km,
    haversine_km(a.on_lat, a.on_lon, b.on_lat, b.on_lon) AS on_distance_km
FROM gaps a JOIN gaps b ON a.vessel_id < b.vessel_id
WHERE overlap_minutes >= 120 AND off_distance_km <= 10 AND on_distance_km <= 10
