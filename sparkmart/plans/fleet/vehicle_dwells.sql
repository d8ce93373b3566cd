WITH flagged AS (
    SELECT *, coalesce(lag(kph) OVER w <> 0 OR event_time - lag(event_time) OVER w > 600000, true) AS starts
    FROM {{position_reports}}
    WHERE is_located
    WINDOW w AS (PARTITION BY id ORDER BY event_time)
)
SELECT id, min(event_time) AS start_ms, max(event_time) AS end_ms, arg_min(route_id, event_time) AS route_id,
       count(*) AS report_count, avg(lat) AS lat, avg(lon) AS lon
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY id ORDER BY event_time) AS dwell FROM flagged WHERE kph = 0)
GROUP BY id, dwell
HAVING end_ms - start_ms >= 240000
