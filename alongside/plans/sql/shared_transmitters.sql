WITH places AS (
    SELECT ssvid, date_trunc('hour', utc(ts)) AS hour, seg_id, count(*) AS reports,
        first(lat ORDER BY ts, lat, lon) AS y, first(lon ORDER BY ts, lat, lon) AS x
    FROM ($clean_positions) WHERE ssvid IS NOT NULL GROUP BY ALL),
led AS (
    SELECT *, first(y) OVER w AS y0, first(x) OVER w AS x0
    FROM places WINDOW w AS (PARTITION BY ssvid, hour ORDER BY reports DESC, seg_id)),
hours AS (SELECT ssvid, hour, count(*) AS segments, max(haversine_km(y0, x0, y, x)) AS km FROM led GROUP BY ALL)
SELECT ssvid, count(*) AS active_hours, count(*) FILTER (km > 100) AS conflict_hours,
    max(segments) AS peak_segments, max(km) AS max_distance_km
FROM hours
GROUP BY ssvid
HAVING conflict_hours > 0
