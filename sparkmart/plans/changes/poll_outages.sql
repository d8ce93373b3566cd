WITH moments AS (
    SELECT route_id, epoch_us(fetched_at) // 1000 AS fetched_ms, count(records) = 0 AS is_down, count(*) AS polls,
           count(*) FILTER (status_code IS NULL OR status_code BETWEEN 500 AND 599) AS retryable
    FROM {{poll_bodies}}
    GROUP BY route_id, fetched_ms
), marked AS (
    SELECT *, NOT is_down OR fetched_ms - lag(fetched_ms) OVER in_route > 86400000 AS breaks
    FROM moments
    WINDOW in_route AS (PARTITION BY route_id ORDER BY fetched_ms)
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY route_id ORDER BY fetched_ms) AS run FROM marked
)
SELECT route_id,
       make_timestamp(min(fetched_ms) * 1000) AT TIME ZONE 'UTC' AS first_failed_at,
       make_timestamp(max(fetched_ms) * 1000) AT TIME ZONE 'UTC' AS last_failed_at,
       sum(polls)::BIGINT AS failed_polls, sum(retryable)::BIGINT AS retryable_polls
FROM numbered
WHERE is_down
GROUP BY route_id, run
