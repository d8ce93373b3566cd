WITH steps AS (
    SELECT id, epoch_ms(event_time)::DATE AS service_date, (event_time - lag(event_time) OVER w) / 1000 AS secs,
           2 * 6371 * asin(sqrt(least(1, sin(radians(lat - lag(lat) OVER w) / 2) ** 2
               + cos(radians(lag(lat) OVER w)) * cos(radians(lat)) * sin(radians(lon - lag(lon) OVER w) / 2) ** 2))) AS km
    FROM {{position_reports}}
    WHERE is_located
    WINDOW w AS (PARTITION BY id ORDER BY event_time)
)
SELECT id, service_date, count(*) FILTER (kind = 'good') AS good_steps, count(*) FILTER (kind = 'gap') AS gap_steps,
       count(*) FILTER (kind = 'jump') AS jump_steps, coalesce(sum(km) FILTER (kind = 'good'), 0) AS distance_km,
       coalesce(sum(secs) FILTER (kind = 'good'), 0) AS tracked_seconds
FROM (
    SELECT *, CASE WHEN secs > 600 THEN 'gap' WHEN km / secs * 3600 > 120 THEN 'jump' ELSE 'good' END AS kind
    FROM steps
    WHERE secs IS NOT NULL
)
GROUP BY id, service_date
