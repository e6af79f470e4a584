WITH feed AS (FROM ais_positions)
SELECT make_timestamptz((epoch_us(ts) // 1800000000 - earlier) * 1800000000) AS window_start,
    floor(lat * 10)::INTEGER AS lat_cell, floor(lon * 10)::INTEGER AS lon_cell, count(*) AS reports,
    count(DISTINCT seg_id) AS segments, count(DISTINCT seg_id) FILTER (speed < 2) AS slow_segments
FROM ($_on_time), range(2) a(earlier)
GROUP BY ALL
