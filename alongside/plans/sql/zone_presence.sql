WITH places AS MATERIALIZED (
    SELECT seg_id, ts, lat, lon, utc(ts)::DATE AS day,
        lag(ts) OVER (PARTITION BY seg_id, day ORDER BY ts) AS previous_ts
    FROM ($resample_tracks_corrected)),
inside AS MATERIALIZED ($_inside_zones)
SELECT a.zone_id, a.seg_id, a.day, 10 * count(*) AS minutes_inside, min(a.ts) AS first_ts, max(a.ts) AS last_ts,
    count(*) FILTER (a.previous_ts IS NOT NULL AND b.ts IS NULL) AS entries
FROM inside a LEFT JOIN inside b ON b.zone_id = a.zone_id AND b.seg_id = a.seg_id AND b.ts = a.previous_ts
GROUP BY ALL
