WITH mapped AS (SELECT seg_id FROM segment_info WHERE feed = 'ais' AND vessel_id IS NOT NULL),
judged AS (
    SELECT *, CASE
        WHEN vessel_1_seg_id IN (FROM bad_segments) OR vessel_2_seg_id IN (FROM bad_segments) THEN 'bad_segment'
        WHEN vessel_1_seg_id NOT IN (FROM mapped) OR vessel_2_seg_id NOT IN (FROM mapped) THEN 'no_vessel'
        WHEN gridcode IS NULL THEN 'no_cell'
        WHEN distance_from_port_m < 10000 THEN 'near_port'
        WHEN distance_from_shore_m IS NULL THEN 'no_shore'
        WHEN distance_from_shore_m <= 0 THEN 'on_land'
        ELSE 'kept' END AS outcome
    FROM raw_encounters
    LEFT JOIN spatial_measures ON gridcode = 'lon:' || cell_text(mean_longitude) || '_lat:' || cell_text(mean_latitude))
SELECT strftime(utc(start_time), '%Y-%m') AS start_month, outcome, count(*) AS raw_rows,
    sum(minutes_from(start_time, end_time))::BIGINT AS total_minutes
FROM judged
GROUP BY ALL
