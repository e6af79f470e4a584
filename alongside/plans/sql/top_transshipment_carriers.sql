WITH totals AS (
    SELECT strftime(utc(start_time), '%Y-%m') AS start_month, vessel_id, count(*) AS encounters,
        count(DISTINCT other_vessel_id) AS fishing_vessels,
        sum(minutes_from(start_time, end_time))::BIGINT AS total_minutes,
        count(*) FILTER (flag <> other_flag) AS foreign_encounters
    FROM ($encounter_events)
    WHERE vessel_class = 'carrier' AND other_class = 'fishing' AND median_speed_knots < 2
    GROUP BY ALL)
SELECT start_month, row_number() OVER (PARTITION BY start_month ORDER BY total_minutes DESC, vessel_id)::INTEGER
    AS carrier_rank,
    * EXCLUDE (start_month)
FROM totals
QUALIFY carrier_rank <= 10
