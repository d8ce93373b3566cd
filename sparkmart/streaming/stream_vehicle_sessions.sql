WITH flagged AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY id ORDER BY event_time) > 600000, true) AS starts
    FROM bus_status
    WHERE event_time > 0
)
SELECT id, min(event_time) AS start_ms, max(event_time) AS end_ms, count(*) AS report_count,
       first(route_id ORDER BY event_time, record_id) AS first_route_id, count(*) FILTER (secs_since_report > 120) AS stale_count
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY id ORDER BY event_time) AS session_no FROM flagged)
GROUP BY id, session_no
