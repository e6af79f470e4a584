WITH before AS MATERIALIZED ($merge_encounters), after AS MATERIALIZED ($remerge_after_id_changes)
SELECT vessel_1_id, vessel_2_id, start_time,
    CASE WHEN a.end_time IS NULL THEN 'added' WHEN b.end_time IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    a.encounter_id AS old_encounter_id, b.encounter_id AS new_encounter_id,
    a.end_time AS old_end_time, b.end_time AS new_end_time,
    coalesce(a.encounter_id, b.encounter_id)
        IN (SELECT encounter_id FROM before INTERSECT SELECT encounter_id FROM after) AS id_in_both
FROM before a FULL JOIN after b USING (vessel_1_id, vessel_2_id, start_time)
WHERE (a.end_time, a.vessel_1_seg_ids, a.vessel_2_seg_ids, a.vessel_1_point_count, a.vessel_2_point_count)
    IS DISTINCT FROM (b.end_time, b.vessel_1_seg_ids, b.vessel_2_seg_ids, b.vessel_1_point_count,
    b.vessel_2_point_count)
