SELECT msg_partition, msg_offset,
       CASE WHEN value_bytes IS NULL THEN 'tombstone' WHEN NOT is_json THEN 'malformed'
            WHEN NOT has_payload THEN 'no_payload' WHEN op = 'd' THEN 'delete'
            WHEN record_id IS NULL OR route_id IS NULL THEN 'no_key'
            WHEN id IS NULL OR secs_since_report IS NULL OR kph IS NULL OR lat IS NULL OR lon IS NULL THEN 'incomplete'
            ELSE 'good' END AS outcome,
       value_bytes
FROM {{parsed_messages}}
