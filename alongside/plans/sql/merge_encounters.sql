WITH raw AS (FROM raw_encounters), assignments AS (FROM segment_info)
FROM ($_published)
