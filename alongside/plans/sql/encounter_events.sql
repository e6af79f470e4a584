WITH sides AS (
    SELECT *, unnest([1, 2]) AS side, unnest([vessel_1_id, vessel_2_id]) AS own_id,
        unnest([vessel_2_id, vessel_1_id]) AS other_id
    FROM ($merge_encounters)),
records AS (
    SELECT DISTINCT ON (vessel_id, valid_from) * REPLACE (nullif(upper(trim(flag, ' ')), '') AS flag)
    FROM vessel_registry ORDER BY record_id DESC)
SELECT own_id AS vessel_id, other_id AS other_vessel_id, start_time, side, encounter_id, end_time,
    mean_latitude, mean_longitude, median_speed_knots, own.shipname, own.flag, own.vessel_class,
    other.shipname AS other_shipname, other.flag AS other_flag, other.vessel_class AS other_class
FROM sides
ASOF LEFT JOIN records own ON own.vessel_id = own_id AND own.valid_from <= start_time
ASOF LEFT JOIN records other ON other.vessel_id = other_id AND other.valid_from <= start_time
