WITH before AS ($create_raw_encounters),
after AS (
    WITH points AS MATERIALIZED (SELECT *, utc(ts)::DATE AS day FROM ($resample_tracks_corrected)),
    rules AS (SELECT 500 AS radius_m, 100 AS max_rank, 60 AS min_minutes)
    FROM ($_runs))
FROM ($_raw_changes)
