WITH columns AS (
    SELECT unnest(['record_id', 'id', 'route_id', 'direction_id', 'predictable', 'secs_since_report', 'kph', 'heading',
                   'lat', 'lon', 'leading_vehicle_id', 'event_time']) AS column_name,
           unnest(range(1, 13)) AS place
), cells AS (
    SELECT unnest(old_image) AS old_value, unnest(new_image) AS new_value, unnest(range(1, 13)) AS place
    FROM {{distinct_changes}}
    WHERE op = 'u' AND old_image IS NOT NULL
)
SELECT column_name, count(cells.place) AS updates,
       count(*) FILTER (old_value IS DISTINCT FROM new_value) AS changed,
       count(*) FILTER (old_value IS NOT NULL AND new_value IS NULL) AS cleared,
       count(*) FILTER (old_value IS NULL AND new_value IS NOT NULL) AS filled
FROM columns LEFT JOIN cells ON cells.place = columns.place
GROUP BY column_name
