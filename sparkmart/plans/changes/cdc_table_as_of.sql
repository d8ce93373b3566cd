WITH changes AS (
    SELECT *, CASE WHEN op IN ('c', 'u', 'r') THEN record_id WHEN op = 'd' THEN before_record_id END AS changed_id,
           min(commit_ms) OVER (
               ORDER BY log_file DESC, log_pos DESC, log_row DESC, msg_offset DESC, msg_partition DESC) AS later_commit_ms
    FROM {{parsed_messages}}
    WHERE changed_id IS NOT NULL
), last_changes AS (
    SELECT *
    FROM changes
    WHERE coalesce(commit_ms, later_commit_ms) <= epoch_ms(TIMESTAMP '2023-07-28 07:00:00')
    QUALIFY row_number() OVER (
        PARTITION BY changed_id ORDER BY log_file DESC, log_pos DESC, log_row DESC, msg_offset DESC, msg_partition DESC) = 1
)
SELECT * FROM bus_status WHERE record_id NOT IN (SELECT changed_id FROM last_changes)
UNION ALL
SELECT record_id, id, route_id, direction_id, predictable, secs_since_report, kph, heading, lat, lon,
       leading_vehicle_id, event_time
FROM last_changes
WHERE op <> 'd'
