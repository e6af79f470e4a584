WITH segments AS (
    SELECT seg_id, min(ssvid) AS ssvid, count(*) AS reports, count(DISTINCT ts) AS instants,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM ($clean_positions) GROUP BY seg_id)
SELECT *, instants < 10 AS is_short,
    EXISTS (FROM segments b WHERE b.ssvid = a.ssvid AND b.instants > a.instants
        AND b.first_ts <= a.last_ts AND a.first_ts <= b.last_ts) AS is_overlapping
FROM segments a
