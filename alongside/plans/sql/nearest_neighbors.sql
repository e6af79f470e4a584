WITH points AS MATERIALIZED ($resample_tracks)
SELECT seg_id, ts, neighbor_seg_id, neighbor_rank, distance_km, neighbor_lat, neighbor_lon, neighbor_density
FROM ($_neighbors)
WHERE distance_km <= 0.5 AND neighbor_rank <= 100
