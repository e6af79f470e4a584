WITH points AS MATERIALIZED ($resample_tracks)
SELECT ts, seg_id AS seg_id_1, neighbor_seg_id AS seg_id_2, distance_km
FROM ($_neighbors) WHERE seg_id < neighbor_seg_id
