WITH places AS MATERIALIZED (
    SELECT vessel_1_id, vessel_2_id, start_time, mean_latitude AS lat, mean_longitude AS lon FROM ($merge_encounters))
SELECT vessel_1_id, vessel_2_id, start_time,
    coalesce(list(zone_id ORDER BY zone_id) FILTER (zone_id IS NOT NULL), []) AS zone_ids,
    coalesce(bool_or(zone_kind = 'reserve'), false) AS in_reserve
FROM places LEFT JOIN ($_inside_zones) USING (vessel_1_id, vessel_2_id, start_time)
GROUP BY ALL
