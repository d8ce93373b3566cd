WITH fields AS (
    SELECT poll_id, record, unnest(list_distinct(json_keys(record))) AS field_name
    FROM (SELECT poll_id, unnest(records) AS record FROM {{poll_bodies}})
    WHERE json_type(record) = 'OBJECT'
), table_columns AS (
    SELECT unnest(['record_id', 'id', 'route_id', 'direction_id', 'predictable', 'secs_since_report', 'kph', 'heading',
                   'lat', 'lon', 'leading_vehicle_id', 'event_time']) AS column_name
)
SELECT field_name, column_name, count(*) AS record_count,
       count(*) FILTER (json_type(json_extract(record, '$.*')[list_position(json_keys(record), field_name)]) = 'NULL') AS null_count,
       count(DISTINCT poll_id) AS poll_count
FROM fields LEFT JOIN table_columns ON replace(column_name, '_', '') = replace(lower(field_name), '_', '')
GROUP BY field_name, column_name
