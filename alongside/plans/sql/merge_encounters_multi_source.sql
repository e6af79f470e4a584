WITH raw AS (FROM raw_encounters), rejected AS (FROM bad_segments LIMIT 0),
vessels AS (
    SELECT if(feed = 'vms', 'vms:', '') || seg_id AS seg_id, vessel_id FROM segment_info WHERE feed IN ('ais', 'vms')),
eligible AS ($_eligible), limits AS (SELECT 4 AS gap_hours, 0 AS min_minutes)
SELECT * EXCLUDE (gap_hours, min_minutes) FROM ($_meetings)
