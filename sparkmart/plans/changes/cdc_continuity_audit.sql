WITH initial AS (
    SELECT record_id AS changed_id,
           [record_id::VARCHAR, id::VARCHAR, route_id::VARCHAR, direction_id, predictable::VARCHAR,
            secs_since_report::VARCHAR, kph::VARCHAR, heading::VARCHAR, lat::VARCHAR, lon::VARCHAR,
            leading_vehicle_id::VARCHAR, event_time::VARCHAR] AS initial_image
    FROM bus_status
), traced AS (
    SELECT *, CASE WHEN lag(op) OVER history IS NULL THEN initial_image
                   WHEN lag(op) OVER history <> 'd' THEN lag(new_image) OVER history END AS known_image
    FROM {{distinct_changes}} LEFT JOIN initial USING (changed_id)
    WINDOW history AS (PARTITION BY changed_id ORDER BY log_file NULLS FIRST, log_pos NULLS FIRST, log_row NULLS FIRST)
)
SELECT log_file, op,
       CASE WHEN op = 'c' AND known_image IS NOT NULL THEN 'collides'
            WHEN op IN ('c', 'r') THEN 'follows'
            WHEN known_image IS NULL THEN 'unknown_record'
            WHEN old_image IS NULL THEN 'unverifiable'
            WHEN old_image IS DISTINCT FROM known_image THEN 'differs'
            ELSE 'follows' END AS verdict,
       count(*) AS changes, min(log_pos) AS first_log_pos
FROM traced
GROUP BY ALL
