WITH places AS (
    SELECT DISTINCT seg_id, ts, lat, lon FROM ($clean_positions)
    WHERE ssvid IN (SELECT ssvid FROM vessel_registry WHERE watchlisted))
SELECT zone_id, seg_id, utc(ts)::DATE AS day, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS instants
FROM ($_inside_zones)
WHERE zone_kind = 'reserve'
GROUP BY ALL
