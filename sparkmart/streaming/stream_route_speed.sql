SELECT route_id, epoch_ms(start_ms) AT TIME ZONE 'UTC' AS window_start, count(*) AS report_count,
       count(*) FILTER (kph = 0) AS stopped_count, avg(kph) AS mean_kph, max(kph) AS max_kph
FROM (
    SELECT route_id, kph, (event_time // 120000 - unnest([0, 1, 2, 3, 4])) * 120000 AS start_ms
    FROM bus_status
    WHERE event_time > 0 AND kph BETWEEN 0 AND 120
)
GROUP BY route_id, start_ms
