SELECT msg_partition, msg_offset, op, record_id, id, route_id, direction_id, predictable, secs_since_report, kph, heading,
       lat, lon, leading_vehicle_id, event_time, TRY(epoch_ms(event_time)) AT TIME ZONE 'UTC' AS event_ts
FROM {{parsed_messages}}
