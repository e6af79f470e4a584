-- For each row of `points`, all others within 1 km at the same instant, ranked.
SELECT *, row_number() OVER (PARTITION BY seg_id, ts ORDER BY distance_km, neighbor_seg_id)::INTEGER AS neighbor_rank
FROM (
    SELECT a.*, b.seg_id AS neighbor_seg_id, b.lat AS neighbor_lat, b.lon AS neighbor_lon,
        b.point_density AS neighbor_density, haversine_km(a.lat, a.lon, b.lat, b.lon) AS distance_km
    FROM points a JOIN points b ON a.ts = b.ts AND a.seg_id <> b.seg_id
    WHERE abs(a.lat - b.lat) < 0.01 OR greatest(abs(a.lat), abs(b.lat)) > 90)
WHERE distance_km <= 1
