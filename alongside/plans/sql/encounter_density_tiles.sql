SELECT cells_per_degree, period, floor(mean_latitude * cells_per_degree)::INTEGER AS lat_cell,
    floor(mean_longitude * cells_per_degree)::INTEGER AS lon_cell, count(*) AS encounters,
    len(list_distinct(flatten(list([vessel_1_id, vessel_2_id])))) AS vessels,
    sum(minutes_from(start_time, end_time))::BIGINT AS total_minutes
FROM (SELECT *, unnest([strftime(utc(start_time), '%Y-%m'), 'all']) AS period FROM ($merge_encounters)),
    unnest([1, 10, 100]) a(cells_per_degree)
GROUP BY ALL
