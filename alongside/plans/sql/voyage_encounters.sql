WITH sides AS (
    SELECT *, unnest([1, 2]) AS side, unnest([vessel_1_id, vessel_2_id]) AS own_id FROM ($encounters_end_to_end)),
visits AS MATERIALIZED ($port_visits)
SELECT vessel_1_id, vessel_2_id, start_time, side, encounter_id, earlier.port_id AS from_port_id,
    earlier.exit_time AS departed_at, later.port_id AS to_port_id, later.entry_time AS arrived_at
FROM sides
ASOF LEFT JOIN visits earlier ON earlier.vessel_id = own_id AND earlier.exit_time <= start_time
ASOF LEFT JOIN visits later ON later.vessel_id = own_id AND later.entry_time >= end_time
