SELECT route_id, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS polls,
       count(*) FILTER (status_code IS NULL) AS no_response,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS retry,
       count(*) FILTER (status_code NOT BETWEEN 500 AND 599 AND status_code NOT BETWEEN 200 AND 299) AS no_retry,
       count(records) AS converted,
       count(*) FILTER (status_code BETWEEN 200 AND 299 AND records IS NULL) AS unreadable,
       coalesce(sum(len(records)), 0)::BIGINT AS records
FROM {{poll_bodies}}
GROUP BY route_id, hour_start
