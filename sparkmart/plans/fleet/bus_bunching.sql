WITH located AS (SELECT * FROM {{position_reports}} WHERE is_located),
nearby AS (SELECT *, event_time // 60000 + unnest([-1, 0, 1]) AS near_minute FROM located)
SELECT a.record_id, a.id, a.route_id, a.event_time, b.id AS nearest_id,
       2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS nearest_m
FROM located a
JOIN nearby b ON b.route_id = a.route_id AND b.direction_id = a.direction_id AND b.near_minute = a.event_time // 60000
WHERE a.id <> b.id AND abs(a.event_time - b.event_time) <= 60000 AND nearest_m <= 300
QUALIFY row_number() OVER (PARTITION BY a.record_id ORDER BY nearest_m, b.id) = 1
