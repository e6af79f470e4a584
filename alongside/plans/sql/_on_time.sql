-- The usable reports in `feed` that were received within six hours.
SELECT * FROM ($_usable) WHERE seconds_from(ts, received_at) BETWEEN 0 AND 21600
