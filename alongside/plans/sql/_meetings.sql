-- The rows of `eligible` merged for each row of `limits` (gap_hours, min_minutes).
WITH paired AS (
    SELECT *, least(vessel_1_id, vessel_2_id) AS low, greatest(vessel_1_id, vessel_2_id) AS high,
        vessel_1_id = high AS swaps, seconds_from(start_time, end_time) AS weight,
        row_number() OVER (ORDER BY start_time, end_time, vessel_1_id, vessel_1_seg_id, vessel_2_id, vessel_2_seg_id,
            start_lat, start_lon, end_lat, end_lon) AS place
    FROM eligible, limits),
reached AS (
    SELECT *, max(end_time) OVER (PARTITION BY gap_hours, min_minutes, low, high ORDER BY place
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_end
    FROM paired),
numbered AS (
    SELECT *, count(*) FILTER (seconds_from(earlier_end, start_time) >= 3600 * gap_hours)
        OVER (PARTITION BY gap_hours, min_minutes, low, high ORDER BY place) AS meeting
    FROM reached),
meetings AS (
    SELECT gap_hours, min_minutes, min(start_time) AS start_time, max(end_time) AS end_time,
        sum(weight * mean_latitude) / sum(weight) AS mean_latitude,
        degrees(atan2(sum(weight * sin(radians(mean_longitude))), sum(weight * cos(radians(mean_longitude)))))
            AS mean_longitude,
        median(median_distance_km) AS median_distance_km, median(median_speed_knots) AS median_speed_knots,
        first(start_lat ORDER BY place) AS start_lat, first(start_lon ORDER BY place) AS start_lon,
        first(end_lat ORDER BY numbered.end_time DESC, place) AS end_lat,
        first(end_lon ORDER BY numbered.end_time DESC, place) AS end_lon,
        low AS vessel_1_id, list_sort(list(DISTINCT if(swaps, vessel_2_seg_id, vessel_1_seg_id))) AS vessel_1_seg_ids,
        sum(if(swaps, vessel_2_point_count, vessel_1_point_count))::BIGINT AS vessel_1_point_count,
        high AS vessel_2_id, list_sort(list(DISTINCT if(swaps, vessel_1_seg_id, vessel_2_seg_id))) AS vessel_2_seg_ids,
        sum(if(swaps, vessel_1_point_count, vessel_2_point_count))::BIGINT AS vessel_2_point_count
    FROM numbered
    GROUP BY gap_hours, min_minutes, low, high, meeting)
SELECT id_of(vessel_1_seg_ids[1], vessel_2_seg_ids[1], start_time) AS encounter_id, *
FROM meetings
WHERE minutes_from(start_time, end_time) >= min_minutes
