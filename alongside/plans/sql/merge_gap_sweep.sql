WITH eligible AS ($eligible_raw_encounters),
limits AS (FROM unnest([1, 4, 24]) a(gap_hours), unnest([0, 120, 480]) b(min_minutes))
SELECT gap_hours, min_minutes, count(encounter_id) AS encounters,
    count(DISTINCT [vessel_1_id, vessel_2_id]) FILTER (encounter_id IS NOT NULL) AS vessel_pairs,
    coalesce(sum(minutes_from(start_time, end_time)), 0)::BIGINT AS total_minutes,
    coalesce(max(minutes_from(start_time, end_time)), 0) AS longest_minutes
FROM limits LEFT JOIN ($_meetings) USING (gap_hours, min_minutes)
GROUP BY ALL
