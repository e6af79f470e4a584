WITH known AS (SELECT gridcode FROM spatial_measures)
SELECT encounter_id, plain_gridcode, gridcode, distance_from_shore_m, distance_from_port_m,
    gridcode IN (FROM known) AND plain_gridcode NOT IN (FROM known) AS recovered
FROM ($_coded) LEFT JOIN spatial_measures USING (gridcode)
