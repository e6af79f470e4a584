WITH feed AS (FROM ais_positions), instants AS (SELECT DISTINCT seg_id, ts FROM ($_on_time))
SELECT seg_id, ts AS silent_since, lead(ts) OVER (PARTITION BY seg_id ORDER BY ts) AS resumed_at
FROM instants
QUALIFY epoch_ms(coalesce(resumed_at, max(ts) OVER ())) - epoch_ms(ts) >= 14400000
