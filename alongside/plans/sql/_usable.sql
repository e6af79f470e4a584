-- The usable reports in `feed`.
SELECT * REPLACE (
    make_timestamptz(epoch_us(ts) - (epoch_us(ts) % 1000 + 1000) % 1000) AS ts,
    if(isfinite(speed), speed, NULL) AS speed,
    if(isfinite(course), course, NULL) AS course)
FROM feed
WHERE seg_id IS NOT NULL AND feed.ts IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
