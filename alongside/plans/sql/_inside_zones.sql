-- The rows of `places` (lat, lon and a key) with each zone that holds them.
WITH edges AS (SELECT zone_id, zone_kind, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM sea_zones),
upright AS (
    SELECT zone_id, zone_kind, least(a.lat, b.lat) AS y0, greatest(a.lat, b.lat) AS y1,
        if(a.lat < b.lat, a.lon, b.lon) AS x0, if(a.lat < b.lat, b.lon, a.lon) AS x1,
        unnest(generate_series(floor(y0)::BIGINT, floor(y1)::BIGINT)) AS degree
    FROM edges)
SELECT places.*, zone_id, zone_kind
FROM places JOIN upright ON degree = floor(lat) AND y0 <= lat AND lat < y1
GROUP BY ALL
HAVING count(*) FILTER (x0 + (lat - y0) * (x1 - x0) / (y1 - y0) > lon) % 2 = 1
