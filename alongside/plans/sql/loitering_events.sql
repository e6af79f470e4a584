WITH judged AS (SELECT *, speed < 2 AND coalesce(port.km >= 10, true) AS idle FROM ($_tracks_and_ports)),
numbered AS (
    SELECT *, count(*) FILTER (NOT idle OR step_seconds >= 3600) OVER (PARTITION BY vessel_id ORDER BY ts) AS stretch
    FROM judged)
SELECT vessel_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS fixes, avg(lat) AS mean_latitude,
    degrees(atan2(avg(sin(radians(lon))), avg(cos(radians(lon))))) AS mean_longitude, avg(speed) AS mean_speed
FROM numbered
WHERE idle
GROUP BY vessel_id, stretch
HAVING seconds_from(start_time, end_time) >= 7200
