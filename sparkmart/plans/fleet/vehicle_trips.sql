WITH flagged AS (
    SELECT *, coalesce(route_id <> lag(route_id) OVER w OR direction_id <> lag(direction_id) OVER w
                       OR event_time - lag(event_time) OVER w > 600000, true) AS starts
    FROM {{position_reports}}
    WHERE direction_id IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY event_time)
)
SELECT id, trip_no, route_id, direction_id, min(event_time) AS start_ms, max(event_time) AS end_ms,
       count(*) AS report_count, avg(kph) FILTER (kph BETWEEN 0 AND 120) AS mean_kph
FROM (SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY id ORDER BY event_time))::INTEGER AS trip_no FROM flagged)
GROUP BY ALL
