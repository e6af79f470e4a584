SELECT seg_id, ts, lat, lon, speed, course, count(*) OVER (PARTITION BY seg_id) AS reports
FROM ($clean_positions)
QUALIFY row_number() OVER (PARTITION BY seg_id ORDER BY
    ts DESC, received_at DESC NULLS LAST, lat DESC, lon DESC, speed DESC NULLS LAST, course DESC NULLS LAST) = 1
