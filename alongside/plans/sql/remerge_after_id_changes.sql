WITH raw AS (FROM raw_encounters), assignments AS ($segment_map_upsert)
FROM ($_published)
