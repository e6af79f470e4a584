WITH pairs AS MATERIALIZED (
    SELECT DISTINCT vessel_1_id, vessel_2_id FROM ($merge_encounters) WHERE vessel_1_id <> vessel_2_id),
arcs AS (SELECT unnest([vessel_1_id, vessel_2_id]) AS vessel_id, unnest([vessel_2_id, vessel_1_id]) AS partner_id
FROM pairs),
networks AS (
    WITH RECURSIVE linked AS (
        FROM arcs UNION SELECT linked.vessel_id, arcs.partner_id
        FROM linked JOIN arcs ON arcs.vessel_id = linked.partner_id)
    SELECT vessel_id, min(partner_id) AS network_id, count(*) AS network_size FROM linked GROUP BY ALL)
FROM networks JOIN (SELECT vessel_id, count(*) AS partners FROM arcs GROUP BY ALL) USING (vessel_id)
