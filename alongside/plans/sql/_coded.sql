-- The raw encounters with their plain and their normalised cell code.
SELECT *, greatest(-89.99::DOUBLE, least(89.99::DOUBLE, mean_latitude)) AS clipped,
    'lon:' || cell_text(mean_longitude) || '_lat:' AS prefix, prefix || cell_text(mean_latitude) AS plain_gridcode,
    replace(replace(prefix || cell_text(clipped), '-000.00', '+000.00'), '+180.00', '-180.00') AS gridcode
FROM raw_encounters
