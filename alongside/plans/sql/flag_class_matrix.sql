WITH dimensions AS (
    SELECT vessel_id, minutes_from(start_time, end_time) AS length, unnest(['flag', 'class']) AS dimension,
        unnest([flag, vessel_class]) AS own, unnest([other_flag, other_class]) AS other
    FROM ($encounter_events) WHERE vessel_id <> other_vessel_id)
SELECT dimension, own_value, other_value, count(*) AS event_count, count(DISTINCT vessel_id) AS vessels,
    sum(length)::BIGINT AS total_minutes
FROM dimensions,
    unnest([coalesce(own, '(unknown)'), '(all)']) a(own_value),
    unnest([coalesce(other, '(unknown)'), '(all)']) b(other_value)
GROUP BY ALL
