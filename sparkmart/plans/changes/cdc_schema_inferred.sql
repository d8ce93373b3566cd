WITH RECURSIVE payloads AS (
    SELECT document -> '$.payload' AS payload, coalesce((document ->> '$.payload.op') = 'c', false) AS is_create,
           row_number() OVER (ORDER BY is_create DESC, msg_ts, msg_partition, msg_offset) AS message_no
    FROM {{message_documents}}
    WHERE json_type(document, '$.payload') = 'OBJECT'
), nodes AS (
    SELECT message_no, is_create AND message_no = 1 AS is_sample, NULL::VARCHAR AS field_path, payload AS node FROM payloads
    UNION ALL
    SELECT message_no, is_sample, concat_ws('.', field_path, unnest(json_keys(node))), unnest(json_extract(node, '$.*'))
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
), leaves AS (
    SELECT *, CASE WHEN regexp_full_match(node::VARCHAR, '-?[0-9]+') THEN 'bigint'
                   WHEN json_type(node) = 'DOUBLE' THEN 'double' WHEN json_type(node) = 'BOOLEAN' THEN 'boolean'
                   WHEN json_type(node) <> 'NULL' THEN 'string' END AS kind
    FROM nodes
    WHERE json_type(node) <> 'OBJECT'
), paths AS (
    SELECT field_path, count(DISTINCT message_no) FILTER (kind IS NOT NULL) AS non_null_count, bool_or(is_sample) AS in_sample,
           [string_agg(DISTINCT kind, '+' ORDER BY kind), string_agg(DISTINCT kind, '+' ORDER BY kind) FILTER (is_sample)] AS mixes
    FROM leaves
    GROUP BY field_path
), typed AS (
    SELECT *, [CASE WHEN mix IN ('bigint', 'double', 'boolean') THEN mix WHEN mix = 'bigint+double' THEN 'double' ELSE 'string' END
               FOR mix IN mixes] AS types
    FROM paths
)
SELECT field_path, non_null_count, types[1] AS full_type, CASE WHEN in_sample THEN types[2] END AS sample_type FROM typed
