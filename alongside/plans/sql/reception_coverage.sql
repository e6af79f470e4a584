WITH reports AS (
    SELECT floor(lat)::INTEGER AS lat_cell, floor(lon)::INTEGER AS lon_cell, seg_id,
        seconds_from(ts, received_at) AS delay,
        unnest([coalesce(receiver_type, '(unknown)'), '(all)']) AS receiver
    FROM ($clean_positions))
SELECT lat_cell, lon_cell, receiver, count(*) AS reports, count(DISTINCT seg_id) AS segments,
    median(delay) AS median_delay_seconds, count(*) FILTER (delay > 21600) AS late_reports
FROM reports
GROUP BY ALL
