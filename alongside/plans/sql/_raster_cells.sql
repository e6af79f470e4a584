-- One row per cell of a strip that has a value.
FROM (SELECT layer, row_idx, (first_col + unnest(range(len(cells))))::INTEGER AS col_idx, unnest(cells) AS value
FROM raster_strips)
WHERE NOT isnan(value)
