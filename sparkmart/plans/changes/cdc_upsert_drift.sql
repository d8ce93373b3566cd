WITH messages AS (SELECT * FROM {{parsed_messages}}),
source AS (SELECT * FROM {{cdc_mirror_with_deletes}}),
upserted AS (
    SELECT record_id, id, route_id, direction_id, predictable, secs_since_report, kph, heading, lat, lon,
           leading_vehicle_id, event_time
    FROM (
        SELECT * FROM bus_status WHERE record_id IN (SELECT unnest([record_id, before_record_id]) FROM messages)
        UNION ALL BY NAME
        SELECT * FROM messages WHERE record_id IS NOT NULL AND route_id IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY route_id, record_id
        ORDER BY event_time DESC, log_file DESC, log_pos DESC, log_row DESC, msg_offset DESC, msg_partition DESC) = 1
), compared AS (
    SELECT u.route_id,
           CASE WHEN s.record_id IS NULL THEN 'deleted_at_source'
                WHEN s.route_id IS DISTINCT FROM u.route_id THEN 'moved_route'
                WHEN s IS DISTINCT FROM u THEN 'outdated'
                ELSE 'in_step' END AS drift
    FROM upserted u LEFT JOIN source s ON s.record_id = u.record_id
)
SELECT route_id,
       count(*) FILTER (drift = 'in_step') AS in_step,
       count(*) FILTER (drift = 'deleted_at_source') AS deleted_at_source,
       count(*) FILTER (drift = 'moved_route') AS moved_route,
       count(*) FILTER (drift = 'outdated') AS outdated
FROM compared
GROUP BY route_id
