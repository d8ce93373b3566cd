WITH changes AS (
    SELECT *
    FROM (
        SELECT *, CASE WHEN op IN ('c', 'u', 'r') THEN record_id WHEN op = 'd' THEN before_record_id END AS changed_id
        FROM {{parsed_messages}}
    )
    WHERE changed_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY changed_id, log_file, log_pos, log_row ORDER BY msg_offset, msg_partition) = 1
)
SELECT changed_id AS record_id, (row_number() OVER history)::INTEGER AS version_no, op,
       if(op = 'd', NULL, route_id) AS route_id, if(op = 'd', NULL, kph) AS kph, if(op = 'd', NULL, event_time) AS event_time,
       commit_ms AS valid_from_ms, lead(commit_ms) OVER history AS valid_to_ms,
       lead(op) OVER history IS NULL AND op <> 'd' AS is_current
FROM changes
WINDOW history AS (PARTITION BY changed_id ORDER BY log_file NULLS FIRST, log_pos NULLS FIRST, log_row NULLS FIRST)
