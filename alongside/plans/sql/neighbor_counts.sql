WITH points AS MATERIALIZED ($resample_tracks)
SELECT seg_id, ts, count(*) FILTER (distance_km <= 0.5) AS neighbor_count
FROM points LEFT JOIN ($_neighbors) USING (seg_id, ts)
GROUP BY ALL
