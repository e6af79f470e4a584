WITH vessels AS (
    FROM segment_info WHERE feed = 'ais' AND vessel_id IS NOT NULL AND seg_id NOT IN (FROM bad_segments)),
eligible AS (
    SELECT raw.*, one.vessel_id AS vessel_1_id, two.vessel_id AS vessel_2_id
    FROM ($_coded) raw
    JOIN spatial_measures USING (gridcode)
    JOIN vessels one ON one.seg_id = vessel_1_seg_id
    JOIN vessels two ON two.seg_id = vessel_2_seg_id
    WHERE distance_from_port_m >= 10000 AND distance_from_shore_m > 0),
limits AS (SELECT 4 AS gap_hours, 120 AS min_minutes)
SELECT * EXCLUDE (gap_hours, min_minutes) FROM ($_meetings)
