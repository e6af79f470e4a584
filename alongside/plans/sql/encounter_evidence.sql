WITH sides AS MATERIALIZED (
    SELECT vessel_1_id, vessel_2_id, start_time, end_time, unnest([1, 2]) AS side,
        unnest([vessel_1_seg_ids, vessel_2_seg_ids]) AS seg_ids
    FROM ($encounters_end_to_end)),
instants AS (
    SELECT vessel_1_id, vessel_2_id, start_time, side, ts, speed
    FROM (SELECT *, unnest(seg_ids) AS seg_id FROM sides) JOIN ($dedupe_positions) USING (seg_id)
    WHERE ts BETWEEN start_time AND end_time
    UNION ALL
    SELECT vessel_1_id, vessel_2_id, start_time, side, unnest([start_time, end_time]), NULL FROM sides)
SELECT vessel_1_id, vessel_2_id, start_time, side, count(speed) AS fixes, avg(speed) AS mean_speed,
    max(speed) AS max_speed,
    max(seconds_from(previous_ts, ts)) AS longest_silence_seconds
FROM (SELECT *, lag(ts) OVER (PARTITION BY vessel_1_id, vessel_2_id, start_time, side ORDER BY ts) AS previous_ts
FROM instants)
GROUP BY ALL
