WITH slots AS (
    SELECT DISTINCT vessel_1_seg_id, vessel_2_seg_id, start_time, end_time,
        unnest(range(epoch_us(start_time), epoch_us(end_time), 600000000)) AS slot
    FROM raw_encounters),
mirrored AS (SELECT DISTINCT vessel_2_seg_id AS one, vessel_1_seg_id AS two, slot AS mirror_slot FROM slots)
SELECT vessel_1_seg_id, vessel_2_seg_id, start_time, end_time, 10 * count(*) AS duration_minutes,
    10 * count(mirror_slot) AS confirmed_minutes, if(confirmed_minutes = 0, 'missing', 'partial') AS mismatch
FROM slots LEFT JOIN mirrored ON one = vessel_1_seg_id AND two = vessel_2_seg_id AND mirror_slot = slot
GROUP BY vessel_1_seg_id, vessel_2_seg_id, start_time, end_time
HAVING confirmed_minutes < duration_minutes
