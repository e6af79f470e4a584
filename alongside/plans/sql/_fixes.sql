-- One fix per segment and instant of `feed`.
SELECT seg_id, ts, lat, lon, speed, coalesce(atan2(east, north), 0) AS course_rad
FROM (
    SELECT seg_id, ts, median(lat) AS lat, median(lon) AS lon, median(speed) AS speed,
        median(sin(radians(course))) AS east, median(cos(radians(course))) AS north
    FROM ($_usable)
    GROUP BY seg_id, ts)
WHERE speed IS NOT NULL AND (east IS NOT NULL OR speed <= 0.35)
