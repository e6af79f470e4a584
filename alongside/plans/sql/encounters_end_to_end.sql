WITH raw AS MATERIALIZED ($create_raw_encounters), assignments AS (FROM segment_info)
FROM ($_published)
