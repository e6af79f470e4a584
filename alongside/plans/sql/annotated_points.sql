WITH points AS MATERIALIZED ($resample_tracks),
lists AS (
    SELECT seg_id, ts, list(neighbor_seg_id ORDER BY neighbor_rank) AS ids,
        list(distance_km ORDER BY neighbor_rank) AS km
    FROM ($_neighbors) WHERE neighbor_rank <= 100 GROUP BY ALL)
SELECT points.*, coalesce(ids, []) AS neighbor_seg_ids, coalesce(km, []) AS neighbor_distances_km
FROM points LEFT JOIN lists USING (seg_id, ts)
