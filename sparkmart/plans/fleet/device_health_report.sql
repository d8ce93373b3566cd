SELECT id, count(*) AS row_count, count(*) FILTER (untimed) AS no_time, count(*) FILTER (misplaced) AS bad_position,
       count(*) FILTER (implausible) AS bad_speed, count(*) FILTER (misdirected) AS bad_heading, count(*) FILTER (aged) AS stale,
       count(*) FILTER (NOT (untimed OR misplaced OR implausible OR misdirected OR aged)) / count(*) AS clean_share,
       count(*) FILTER (NOT untimed) - count(DISTINCT event_time) FILTER (NOT untimed) AS repeated
FROM (
    SELECT id, event_time, coalesce(event_time <= 0, true) AS untimed,
           lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180 OR (lat = 0 AND lon = 0) AS misplaced,
           kph NOT BETWEEN 0 AND 120 AS implausible, coalesce(heading NOT BETWEEN 0 AND 359, false) AS misdirected,
           secs_since_report > 120 AS aged
    FROM bus_status
)
GROUP BY id
