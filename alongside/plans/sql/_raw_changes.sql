-- The differences between the raw encounters in `before` and `after`.
SELECT vessel_1_seg_id, vessel_2_seg_id, start_time,
    CASE WHEN a.end_time IS NULL THEN 'added' WHEN b.end_time IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    a.end_time AS old_end_time, b.end_time AS new_end_time,
    a.vessel_1_point_count + a.vessel_2_point_count AS old_points,
    b.vessel_1_point_count + b.vessel_2_point_count AS new_points
FROM before a FULL JOIN after b USING (vessel_1_seg_id, vessel_2_seg_id, start_time)
WHERE (a.end_time, a.vessel_1_point_count, a.vessel_2_point_count)
    IS DISTINCT FROM (b.end_time, b.vessel_1_point_count, b.vessel_2_point_count)
