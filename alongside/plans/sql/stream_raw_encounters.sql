WITH on_time AS (WITH feed AS (FROM ais_positions) FROM ($_on_time)), feed AS (FROM on_time)
FROM ($_detected)
