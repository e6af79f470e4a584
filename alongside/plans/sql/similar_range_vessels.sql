WITH cells AS (
    SELECT DISTINCT vessel_id, floor(lat * 10) AS y, floor(lon * 10) AS x, utc(ts)::DATE AS day FROM ($vessel_tracks)),
ranges AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY vessel_id) AS size FROM cells QUALIFY size >= 10)
SELECT a.vessel_id AS vessel_1_id, b.vessel_id AS vessel_2_id, count(*) AS shared_cells,
    shared_cells / (a.size + b.size - shared_cells) AS similarity
FROM ranges a JOIN ranges b USING (y, x, day)
WHERE a.vessel_id < b.vessel_id
GROUP BY a.vessel_id, b.vessel_id, a.size, b.size
HAVING similarity >= 0.5
