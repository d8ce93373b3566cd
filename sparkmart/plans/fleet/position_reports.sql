-- One row per vehicle and time, with the direction in lower case and whether the position is valid.
SELECT * REPLACE (lower(direction_id) AS direction_id),
       lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0) AS is_located
FROM bus_status
WHERE event_time > 0
QUALIFY record_id = max(record_id) OVER (PARTITION BY id, event_time)
