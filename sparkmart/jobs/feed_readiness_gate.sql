WITH feeds AS (
    SELECT owed.*, landed.object_key IS NOT NULL AS has_landed, newest.location
    FROM {{owed_files}} AS owed
    LEFT JOIN landing_objects landed ON landed.bucket_name = owed.bucket_name AND landed.object_key = owed.object_key
    LEFT JOIN {{feed_manifest}} AS newest ON newest.bucket_name = owed.bucket_name AND newest.table_name = owed.feed
    WHERE owed.file_date = DATE '2023-07-30'
)
SELECT bucket_name, bool_and(has_landed) AS is_ready,
       coalesce(string_agg(object_key, ',' ORDER BY object_key) FILTER (NOT has_landed), '') AS missing,
       if(is_ready, 'trigger', 'alert') AS action,
       CASE WHEN is_ready
            THEN '{"conf":{' || string_agg('"' || feed || '":' || to_json(location), ',' ORDER BY feed) || '}}' END AS payload
FROM feeds
GROUP BY bucket_name
