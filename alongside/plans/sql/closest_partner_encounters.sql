WITH feed AS (FROM ais_positions), points AS MATERIALIZED (FROM ($_points) WHERE NOT extrapolated),
rules AS (SELECT 500 AS radius_m, 1 AS max_rank, 30 AS min_minutes)
SELECT * EXCLUDE (radius_m, min_minutes) FROM ($_runs)
