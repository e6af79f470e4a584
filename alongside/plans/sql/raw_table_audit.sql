WITH dated AS (SELECT *, utc(start_time)::DATE AS day, raw AS whole_row FROM raw_encounters raw),
conflicts AS (SELECT day, encounter_id, count(DISTINCT whole_row) > 1 AS conflicts FROM dated GROUP BY ALL)
SELECT day, count(*) AS raw_rows, count(*) - count(DISTINCT whole_row) AS surplus_copies,
    count(DISTINCT encounter_id) FILTER (conflicts) AS conflicting_ids,
    count(*) FILTER (encounter_id <> id_of(vessel_1_seg_id, vessel_2_seg_id, start_time)) AS wrong_ids,
    count(*) FILTER (greatest(abs(mean_latitude), abs(start_lat), abs(end_lat)) > 90
        OR greatest(abs(mean_longitude), abs(start_lon), abs(end_lon)) > 180) AS bad_coordinates
FROM dated JOIN conflicts USING (day, encounter_id)
GROUP BY day
