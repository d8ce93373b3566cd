WITH merged AS (
    SELECT route_id, stored.record_id IS NOT NULL AS was_stored,
           CASE WHEN candidate.record_id IS NULL THEN 'untouched'
                WHEN stored.record_id IS NULL THEN 'inserted'
                WHEN stored.event_time IS NULL OR candidate.event_time >= stored.event_time THEN 'updated'
                ELSE 'stale' END AS effect,
           if(effect IN ('inserted', 'updated'), candidate.kph, stored.kph) AS final_kph
    FROM bus_status AS stored FULL JOIN {{cdc_precombine}} AS candidate USING (route_id, record_id)
), incoming AS (
    SELECT route_id, count(record_id) AS messages FROM {{parsed_messages}} GROUP BY route_id
)
SELECT route_id, count(*) FILTER (was_stored) AS rows_before, coalesce(any_value(messages), 0) AS incoming_rows,
       count(*) FILTER (effect = 'inserted') AS inserted, count(*) FILTER (effect = 'updated') AS updated,
       count(*) FILTER (effect = 'stale') AS stale, count(*) AS rows_after, coalesce(sum(final_kph), 0)::BIGINT AS sum_kph
FROM merged LEFT JOIN incoming USING (route_id)
GROUP BY route_id
