WITH banded AS (
    SELECT vessel_1_id, vessel_2_id, start_time, encounter_id, strftime(utc(start_time), '%Y-%m') AS start_month,
        CASE WHEN minutes_from(start_time, end_time) < 360 THEN 'short'
            WHEN minutes_from(start_time, end_time) >= 1440 THEN 'long' ELSE 'medium' END AS duration_band
    FROM ($merge_encounters))
SELECT *, count(*) OVER (PARTITION BY start_month, duration_band) AS stratum_size,
    stratum_size / least(stratum_size, 20) AS weight
FROM banded
QUALIFY row_number() OVER (PARTITION BY start_month, duration_band ORDER BY encounter_id, vessel_1_id,
vessel_2_id) <= 20
