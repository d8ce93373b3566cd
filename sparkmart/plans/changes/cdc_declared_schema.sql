WITH blocks AS (
    SELECT msg_ts, json_extract(
        [entry FOR entry IN json_extract(document, '$.schema.fields[*]') IF (entry ->> '$.field') = 'after'][1], '$.fields[*]'
    ) AS declarations
    FROM {{message_documents}}
), declared AS (
    SELECT msg_ts, generate_subscripts(declarations, 1)::INTEGER AS field_no, unnest(declarations) AS declaration FROM blocks
)
SELECT field_no, declaration ->> '$.field' AS field_name, declaration ->> '$.type' AS declared_type,
       TRY_CAST(declaration ->> '$.optional' AS BOOLEAN) AS is_optional,
       CASE declared_type WHEN 'int16' THEN 'smallint' WHEN 'int32' THEN 'int' WHEN 'int64' THEN 'bigint'
                          WHEN 'double' THEN 'double' WHEN 'string' THEN 'string' END AS column_type,
       count(*) AS message_count, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM declared
GROUP BY field_no, field_name, declared_type, is_optional
