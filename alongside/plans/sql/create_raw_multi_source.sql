WITH feed AS (FROM ais_positions UNION ALL BY NAME SELECT * REPLACE ('vms:' || seg_id AS seg_id) FROM vms_positions)
FROM ($_detected)
