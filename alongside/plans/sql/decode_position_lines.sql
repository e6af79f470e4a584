WITH parsed AS (
    SELECT line_id, if(json_valid(payload) AND NOT regexp_matches(payload, '[:,\[]\s*-?(NaN|Infinity)|,\s*[]}]'),
        payload, NULL)::JSON AS line
    FROM position_lines),
shaped AS (
    SELECT *, CASE
        WHEN list_sort(json_keys(line)) = ['course', 'id', 'lat', 'lon', 'speed', 'timestamp']
            THEN ['/id', '/timestamp', '/lat', '/lon', '/speed', '/course']
        WHEN json_array_length(line) = 6 THEN ['/0', '/1', '/2', '/3', '/4', '/5'] END AS paths
    FROM parsed),
typed AS (
    SELECT *, [json_extract_string(line, path) FOR path IN paths] AS texts,
        [try_cast(json_extract_string(line, path) AS DOUBLE) FOR path IN paths] AS numbers,
        array_to_string([json_type(line, path) FOR path IN paths], ' ') AS types
    FROM shaped),
judged AS (
    SELECT *, CASE
        WHEN line IS NULL THEN 'malformed'
        WHEN paths IS NULL THEN 'bad_shape'
        WHEN types NOT SIMILAR TO 'VARCHAR( U?BIGINT| DOUBLE){3}( U?BIGINT| DOUBLE| NULL){2}' THEN 'bad_type'
        WHEN abs(numbers[3]) > 90 OR abs(numbers[4]) > 180 OR numbers[2] < 0 OR numbers[2] >= 4102444800
            THEN 'out_of_range'
        ELSE 'ok' END AS status
    FROM typed)
SELECT line_id, status, texts[1] AS seg_id, make_timestamptz((texts[2]::DECIMAL(30, 12) * 1000000)::BIGINT) AS ts,
    numbers[3] AS lat, numbers[4] AS lon, numbers[5] AS speed, numbers[6] AS course
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'ok'
