-- Every message with the members of its envelope. They are cast from their JSON text, so a quoted number,
-- like any other value of the wrong type, comes out as null.
WITH extracted AS (
    SELECT *,
           json_extract(document -> '$.payload', [
               '$.after.record_id', '$.after.id', '$.after.routeId', '$.after.predictable', '$.after.secsSinceReport',
               '$.after.kph', '$.after.heading', '$.after.leadingVehicleId', '$.after.event_time',
               '$.before.record_id', '$.source.pos', '$.source.row', '$.source.ts_ms']) AS integer_members,
           json_extract(document -> '$.payload', ['$.after.lat', '$.after.lon']) AS number_members,
           json_extract(document -> '$.payload', ['$.op', '$.after.directionId', '$.source.file']) AS text_members
    FROM {{message_documents}}
), typed AS (
    SELECT *,
           [CASE WHEN json_type(m) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(m::VARCHAR AS BIGINT) END
            FOR m IN integer_members] AS integers,
           [TRY_CAST(m::VARCHAR AS DOUBLE) FOR m IN number_members] AS numbers,
           [CASE WHEN json_type(m) = 'VARCHAR' THEN m ->> '$' END FOR m IN text_members] AS texts
    FROM extracted
)
SELECT msg_partition, msg_offset, msg_ts, octet_length(msg_value)::INTEGER AS value_bytes,
       document IS NOT NULL AS is_json,
       coalesce(json_type(document, '$.payload') = 'OBJECT', false) AS has_payload,
       texts[1] AS op, integers[1] AS record_id, integers[2] AS id, integers[3] AS route_id, texts[2] AS direction_id,
       TRY_CAST(integers[4] AS SMALLINT) AS predictable, TRY_CAST(integers[5] AS INTEGER) AS secs_since_report,
       TRY_CAST(integers[6] AS INTEGER) AS kph, TRY_CAST(integers[7] AS INTEGER) AS heading,
       numbers[1] AS lat, numbers[2] AS lon, integers[8] AS leading_vehicle_id, integers[9] AS event_time,
       integers[10] AS before_record_id, texts[3] AS log_file, integers[11] AS log_pos,
       TRY_CAST(integers[12] AS INTEGER) AS log_row, integers[13] AS commit_ms
FROM typed
