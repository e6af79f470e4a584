-- The rows of `raw` at sea, with their vessels from `vessels`, leaving out the segments in `rejected`.
SELECT raw.*, one.vessel_id AS vessel_1_id, two.vessel_id AS vessel_2_id, gridcode
FROM raw
JOIN vessels one ON one.seg_id = vessel_1_seg_id AND one.vessel_id IS NOT NULL
JOIN vessels two ON two.seg_id = vessel_2_seg_id AND two.vessel_id IS NOT NULL
JOIN spatial_measures ON gridcode = 'lon:' || cell_text(mean_longitude) || '_lat:' || cell_text(mean_latitude)
WHERE distance_from_port_m >= 10000 AND distance_from_shore_m > 0
    AND vessel_1_seg_id NOT IN (FROM rejected) AND vessel_2_seg_id NOT IN (FROM rejected)
