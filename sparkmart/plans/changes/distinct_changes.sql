-- Each record's distinct changes, with both row images as lists of twelve texts, or null.
WITH images AS (
    SELECT msg_partition, msg_offset,
           [CASE WHEN json_type(image) = 'OBJECT' THEN list_transform(
                json_extract(image, ['$.record_id', '$.id', '$.routeId', '$.directionId', '$.predictable',
                                     '$.secsSinceReport', '$.kph', '$.heading', '$.lat', '$.lon',
                                     '$.leadingVehicleId', '$.event_time']),
                lambda m, place: CASE
                    WHEN place = 4 THEN if(json_type(m) = 'VARCHAR', m ->> '$', NULL)
                    WHEN place IN (9, 10) THEN TRY_CAST(m::VARCHAR AS DOUBLE)::VARCHAR
                    WHEN json_type(m) NOT IN ('BIGINT', 'UBIGINT') THEN NULL
                    WHEN place = 5 THEN TRY_CAST(m::VARCHAR AS SMALLINT)::VARCHAR
                    WHEN place IN (6, 7, 8) THEN TRY_CAST(m::VARCHAR AS INTEGER)::VARCHAR
                    ELSE TRY_CAST(m::VARCHAR AS BIGINT)::VARCHAR END) END
            FOR image IN json_extract(document, ['$.payload.before', '$.payload.after'])] AS pair
    FROM {{message_documents}}
)
SELECT *
FROM (
    SELECT CASE WHEN op IN ('c', 'u', 'r') THEN record_id WHEN op = 'd' THEN before_record_id END AS changed_id,
           op, log_file, log_pos, log_row, msg_offset, msg_partition, pair[1] AS old_image, pair[2] AS new_image
    FROM {{parsed_messages}} JOIN images USING (msg_partition, msg_offset)
)
WHERE changed_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY changed_id, log_file, log_pos, log_row ORDER BY msg_offset, msg_partition) = 1
