WITH busy AS (
    SELECT vessel_id, slot, list(DISTINCT partner_id) AS partners
    FROM ($_engagements) GROUP BY ALL HAVING len(partners) > 1)
SELECT vessel_id, make_timestamptz(min(slot) * 600000000) AS period_start,
    make_timestamptz((max(slot) + 1) * 600000000) AS period_end, max(len(partners)) AS peak_partners,
    list_sort(list_distinct(flatten(list(partners)))) AS partner_ids
FROM (SELECT *, slot - row_number() OVER (PARTITION BY vessel_id ORDER BY slot) AS stretch FROM busy)
GROUP BY vessel_id, stretch
