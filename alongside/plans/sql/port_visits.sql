WITH placed AS (SELECT vessel_id, ts, if(port.km <= 3, port.id, NULL) AS port_id FROM ($_tracks_and_ports)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vessel_id ORDER BY ts)
        - row_number() OVER (PARTITION BY vessel_id, port_id ORDER BY ts) AS stretch
    FROM placed)
SELECT vessel_id, min(ts) AS entry_time, max(ts) AS exit_time, port_id, count(*) AS fixes
FROM numbered
WHERE port_id IS NOT NULL
GROUP BY vessel_id, port_id, stretch
HAVING seconds_from(entry_time, exit_time) >= 3600
