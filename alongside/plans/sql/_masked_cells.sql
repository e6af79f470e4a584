-- The masked cells of both layers.
SELECT DISTINCT layer, row_idx, col_idx
FROM ($_raster_cells)
WHERE layer = 'land' AND value > 0.5 OR layer = 'port_km' AND value <= 10
