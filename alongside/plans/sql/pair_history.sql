SELECT vessel_1_id, vessel_2_id, count(*) AS encounters,
    sum(minutes_from(start_time, end_time))::BIGINT AS total_minutes,
    min(start_time) AS first_start, max(end_time) AS last_end,
    count(DISTINCT date_trunc('month', utc(start_time))) AS active_months,
    median(seconds_from(previous_end, start_time) / 3600) AS median_pause_hours
FROM (
    SELECT *, lag(end_time) OVER (PARTITION BY vessel_1_id, vessel_2_id ORDER BY start_time) AS previous_end
    FROM ($merge_encounters) WHERE vessel_1_id <> vessel_2_id)
GROUP BY ALL
