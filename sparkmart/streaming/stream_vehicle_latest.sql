SELECT id, record_id, route_id, direction_id, kph, heading, lat, lon, event_time
FROM {{parsed_messages}}
WHERE id IS NOT NULL AND event_time > 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY event_time DESC, log_file DESC, log_pos DESC, log_row DESC, msg_offset DESC, msg_partition DESC) = 1
