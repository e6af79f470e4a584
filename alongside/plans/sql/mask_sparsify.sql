WITH masked AS ($_masked_cells),
flips AS (
    SELECT layer, row_idx, col FROM (SELECT *, unnest([col_idx, col_idx + 1]) AS col FROM masked)
    WHERE col < 36000 GROUP BY ALL HAVING count(*) = 1)
FROM (SELECT layer, row_idx, list(col ORDER BY col) AS flip_cols FROM flips GROUP BY ALL)
JOIN (SELECT layer, row_idx, count(*) AS masked_cells FROM masked GROUP BY ALL) USING (layer, row_idx)
