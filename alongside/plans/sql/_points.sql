-- The grid points of `feed`. true_lat and true_lon follow the true heading and the short way across longitude 180.
WITH timed AS (SELECT *, epoch_us(ts) AS t, floor(epoch_us(ts) / 86400e6)::BIGINT AS day FROM ($_fixes)),
legs AS (
    SELECT *, lag(t) OVER w AS t0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, lag(speed) OVER w AS speed0,
        row_number() OVER w AS number, lead(t) OVER w IS NULL AS is_last
    FROM timed WINDOW w AS (PARTITION BY seg_id, day ORDER BY t)),
nearby AS (SELECT *, (t // 600000000 + unnest(range(-7, 8))) * 600000000 AS g FROM legs),
placed AS (
    SELECT seg_id, day, g, false AS extrapolated, t - t0 AS wait, speed0 + share * (speed - speed0) AS knots,
        if(share = 1, lat, lat0 + share * (lat - lat0)) AS y, if(share = 1, lon, lon0 + share * (lon - lon0)) AS x,
        y AS true_y, if(abs(lon - lon0) > 180, lon0 + share * (lon - lon0 - 360 * sign(lon - lon0)), x) AS true_x
    FROM (SELECT *, (g - t0) / (t - t0) AS share FROM nearby)
    WHERE t - t0 < 3600e6 AND (g > t0 OR g = t0 AND number = 2) AND g <= t
    UNION ALL
    SELECT seg_id, day, g, true, g - t, speed,
        lat + arc * cos(radians(course_rad)), lon + arc * sin(radians(course_rad)) / scale,
        lat + arc * cos(course_rad), lon + arc * sin(course_rad) / scale
    FROM (SELECT *, speed * ((g - t) / 1e6) / 216000 AS arc, greatest(cos(radians(lat)), 0.1) AS scale FROM nearby)
    WHERE (number = 1 AND g < t OR is_last AND g > t) AND abs(g - t) <= 3600e6 AND floor(g / 86400e6) = day)
SELECT seg_id, day, make_timestamptz(g) AS ts, extrapolated, knots AS speed,
    y AS lat, if(extrapolated, x - 360 * floor((x + 180) / 360), x) AS lon,
    true_y AS true_lat, true_x - 360 * floor((true_x + 180) / 360) AS true_lon,
    round_even(600e6 / greatest(wait, 600e6), 2) AS point_density
FROM placed
