SELECT record_id, id, route_id, direction_id, predictable, secs_since_report, kph, heading, lat, lon,
       leading_vehicle_id, event_time
FROM {{parsed_messages}}
WHERE record_id IS NOT NULL AND route_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY route_id, record_id
    ORDER BY event_time DESC, log_file DESC, log_pos DESC, log_row DESC, msg_offset DESC, msg_partition DESC) = 1
