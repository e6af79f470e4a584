WITH slots AS MATERIALIZED (SELECT *, make_timestamp(slot * 600000000)::DATE AS day FROM ($_engagements)),
met AS (SELECT DISTINCT vessel_id, day, partner_id FROM slots),
days AS (
    SELECT vessel_id, day, 10 * count(DISTINCT slot) AS engaged_minutes, count(DISTINCT partner_id) AS partners
    FROM slots GROUP BY ALL)
SELECT days.*, count(DISTINCT partner_id) AS partners_30d
FROM days JOIN met ON met.vessel_id = days.vessel_id AND met.day BETWEEN days.day - 29 AND days.day
GROUP BY ALL
