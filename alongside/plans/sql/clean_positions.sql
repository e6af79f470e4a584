WITH feed AS (FROM ais_positions)
FROM ($_usable)
