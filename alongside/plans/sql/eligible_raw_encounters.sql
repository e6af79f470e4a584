WITH raw AS (FROM raw_encounters), vessels AS (FROM segment_info WHERE feed = 'ais'), rejected AS (FROM bad_segments)
FROM ($_eligible)
