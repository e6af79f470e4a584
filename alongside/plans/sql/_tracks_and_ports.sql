-- The rows of the vessel tracks, each with its nearest port and the distance to it.
SELECT vessel_id, ts, t.lat, t.lon, speed, step_seconds,
    min({'km': haversine_km(t.lat, t.lon, p.lat, p.lon), 'id': port_id}) FILTER (port_id IS NOT NULL) AS port
FROM ($vessel_tracks) t LEFT JOIN ports p ON true
GROUP BY ALL
