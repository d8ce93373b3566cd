SELECT msg_partition,
       CASE WHEN lateness = 0 THEN 'on_time' WHEN lateness <= 120000 THEN 'up_to_2m'
            WHEN lateness <= 3600000 THEN 'up_to_1h' ELSE 'over_1h' END AS band,
       count(*) AS message_count, max(lateness) AS max_lateness_ms, avg(lateness) AS mean_lateness_ms
FROM (
    SELECT msg_partition, max(event_time) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - event_time AS lateness
    FROM {{parsed_messages}}
    WHERE event_time > 0
)
GROUP BY msg_partition, band
