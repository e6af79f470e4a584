WITH feed AS (FROM ais_positions), points AS MATERIALIZED ($_points),
rules AS (SELECT *, 100 AS max_rank FROM unnest([250, 500, 1000]) a(radius_m), unnest([30, 60, 120]) b(min_minutes))
SELECT radius_m, min_minutes, count(encounter_id) AS raw_rows,
    count(DISTINCT list_sort([vessel_1_seg_id, vessel_2_seg_id])) FILTER (encounter_id IS NOT NULL) AS segment_pairs,
    coalesce(sum(minutes_from(start_time, end_time)), 0)::BIGINT AS total_minutes
FROM rules LEFT JOIN ($_runs) USING (radius_m, min_minutes)
GROUP BY ALL
