SELECT (row_idx // 18)::BIGINT AS pixel_row, (col_idx // 18)::BIGINT AS pixel_col, count(*) / 324 AS masked_share
FROM ($_masked_cells)
WHERE layer = 'land'
GROUP BY ALL
