WITH places AS (
    SELECT encounter_id, floor((90 - mean_latitude) * 100)::BIGINT AS row_idx,
        (floor((mean_longitude + 180) * 100)::BIGINT % 36000 + 36000) % 36000 AS col_idx
    FROM raw_encounters),
cells AS (
    SELECT row_idx, col_idx, max(value) FILTER (layer = 'land') AS land_share,
        max(value) FILTER (layer = 'port_km') AS port_km
    FROM ($_raster_cells) GROUP BY ALL)
FROM places LEFT JOIN cells USING (row_idx, col_idx)
