WITH samples AS (
    SELECT floor(lat * 100)::INTEGER AS cell_y, floor(lon * 100)::INTEGER AS cell_x,
           hour(epoch_ms(event_time))::INTEGER AS hour_of_day, id, kph
    FROM {{position_reports}}
    WHERE is_located AND kph BETWEEN 0 AND 120 AND secs_since_report <= 120
), cells AS (
    SELECT cell_y, cell_x, list(kph ORDER BY kph)[(85 * count(*) + 99) // 100] AS free_flow_kph
    FROM samples
    GROUP BY cell_y, cell_x
)
SELECT cell_y, cell_x, hour_of_day, count(*) AS report_count, count(DISTINCT id) AS vehicles, avg(kph) AS mean_kph,
       count(*) FILTER (kph = 0) / count(*) AS stopped_share, free_flow_kph, avg(kph) / nullif(free_flow_kph, 0) AS speed_ratio
FROM samples JOIN cells USING (cell_y, cell_x)
GROUP BY cell_y, cell_x, hour_of_day, free_flow_kph
