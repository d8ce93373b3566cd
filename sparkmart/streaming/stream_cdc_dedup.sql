SELECT DISTINCT log_file, log_pos, log_row, op, coalesce(record_id, before_record_id) AS record_id, commit_ms
FROM {{parsed_messages}}
WHERE op IS NOT NULL AND log_file IS NOT NULL AND log_pos IS NOT NULL AND log_row IS NOT NULL
