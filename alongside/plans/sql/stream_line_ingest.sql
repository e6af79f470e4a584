SELECT DISTINCT seg_id, ts, lat, lon, speed, course FROM ($decode_position_lines) WHERE status = 'ok'
