SELECT vessel_1_id, vessel_2_id, start_time,
    row_number() OVER (PARTITION BY vessel_1_id, vessel_2_id, start_time ORDER BY distance_km, port_id)::INTEGER
        AS port_rank,
    port_id, port_name, country, distance_km
FROM (SELECT *, haversine_km(mean_latitude, mean_longitude, lat, lon) AS distance_km FROM ($merge_encounters), ports)
QUALIFY port_rank <= 3
