-- The standard merge of `raw` under the segment map `assignments`.
WITH vessels AS (FROM assignments WHERE feed = 'ais'), rejected AS (FROM bad_segments),
eligible AS ($_eligible), limits AS (SELECT 4 AS gap_hours, 120 AS min_minutes)
SELECT * EXCLUDE (gap_hours, min_minutes) FROM ($_meetings)
