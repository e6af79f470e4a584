WITH placed AS MATERIALIZED (
    SELECT seg_id, ts, 6371 * cos(radians(lat)) * cos(radians(lon)) AS x,
        6371 * cos(radians(lat)) * sin(radians(lon)) AS y, 6371 * sin(radians(lat)) AS z
    FROM ($resample_tracks_corrected)),
steps AS MATERIALIZED (
    SELECT a.*, b.x - a.x AS dx, b.y - a.y AS dy, b.z - a.z AS dz
    FROM placed a JOIN placed b ON a.seg_id = b.seg_id AND epoch_us(b.ts) = epoch_us(a.ts) + 600000000
    WHERE dx * dx + dy * dy + dz * dz <= 100),
relative AS (
    SELECT a.ts, a.seg_id AS seg_id_1, b.seg_id AS seg_id_2, b.x - a.x AS px, b.y - a.y AS py, b.z - a.z AS pz,
        b.dx - a.dx AS vx, b.dy - a.dy AS vy, b.dz - a.dz AS vz,
        -(px * vx + py * vy + pz * vz) / nullif(vx * vx + vy * vy + vz * vz, 0) AS share
    FROM steps a JOIN steps b ON a.ts = b.ts AND a.seg_id < b.seg_id AND abs(a.z - b.z) < 21)
SELECT ts, seg_id_1, seg_id_2, sqrt((px + share * vx) ** 2 + (py + share * vy) ** 2 + (pz + share * vz) ** 2)
    AS closest_km,
    600 * share AS seconds_after
FROM relative
WHERE share BETWEEN 0 AND 1 AND closest_km <= 0.5
    AND px ** 2 + py ** 2 + pz ** 2 > 0.25 AND (px + vx) ** 2 + (py + vy) ** 2 + (pz + vz) ** 2 > 0.25
