-- The raw encounters of `feed` under the standard rules.
WITH points AS MATERIALIZED ($_points), rules AS (SELECT 500 AS radius_m, 100 AS max_rank, 60 AS min_minutes)
SELECT * EXCLUDE (radius_m, min_minutes) FROM ($_runs)
