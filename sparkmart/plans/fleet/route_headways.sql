WITH departures AS (
    SELECT route_id, direction_id, epoch_ms(event_time)::DATE AS service_date, event_time
    FROM {{position_reports}}
    WHERE direction_id IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY event_time)
    QUALIFY event_time - lag(event_time) OVER w <= 600000 AND route_id = lag(route_id) OVER w
        AND direction_id <> lag(direction_id) OVER w
), headways AS (
    SELECT *, (event_time - lag(event_time) OVER (
        PARTITION BY route_id, direction_id, service_date ORDER BY event_time)) / 1000 AS headway
    FROM departures
)
SELECT route_id, direction_id, service_date, count(*) AS departures, avg(headway) AS mean_headway_s,
       median(headway) AS median_headway_s, max(headway) AS max_headway_s,
       sum(headway * headway) / nullif(2 * sum(headway), 0) AS expected_wait_s
FROM headways
GROUP BY route_id, direction_id, service_date
HAVING count(*) >= 2
