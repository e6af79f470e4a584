-- Every ten minutes that a vessel spends with another, as `slot`, counted from the epoch.
SELECT unnest([vessel_1_id, vessel_2_id]) AS vessel_id, unnest([vessel_2_id, vessel_1_id]) AS partner_id, slot
FROM (
    SELECT *, unnest(range(epoch_us(start_time) // 600000000, epoch_us(end_time) // 600000000)) AS slot
    FROM ($merge_encounters)
    WHERE vessel_1_id <> vessel_2_id)
