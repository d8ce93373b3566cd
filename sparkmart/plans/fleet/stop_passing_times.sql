WITH legs AS (
    SELECT *, 111200 * cos(radians(first(lat) OVER line)) AS scale,
           coalesce(lead(lon) OVER line - lon, 0) * scale AS dx, coalesce(lead(lat) OVER line - lat, 0) * 111200 AS dy
    FROM bus_stops
    WINDOW line AS (PARTITION BY route_id, direction_id ORDER BY stop_seq)
), stops AS (
    SELECT *, sqrt(dx * dx + dy * dy) AS metres, coalesce(sum(sqrt(dx * dx + dy * dy)) OVER (
        PARTITION BY route_id, direction_id ORDER BY stop_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS along
    FROM legs
), candidates AS (
    SELECT record_id, id, event_time, route_id, direction_id, (r.lon - s.lon) * scale AS x, (r.lat - s.lat) * 111200 AS y,
           if(metres = 0, 0, least(greatest((x * dx + y * dy) / (dx * dx + dy * dy), 0), 1)) AS share,
           sqrt((x - share * dx) ** 2 + (y - share * dy) ** 2) AS away,
           if(share = 1, next_along, along + share * metres) AS progress
    FROM {{position_reports}} r
    JOIN (SELECT *, lead(along) OVER (PARTITION BY route_id, direction_id ORDER BY stop_seq) AS next_along FROM stops) s
        USING (route_id, direction_id)
    WHERE is_located
), steps AS (
    SELECT *, lag(placed) OVER (PARTITION BY id ORDER BY event_time) AS earlier
    FROM (
        SELECT * FROM candidates WHERE away <= 100
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY away, progress) = 1
    ) placed
)
SELECT record_id, id, route_id, stop_id, stop_seq,
       earlier.event_time
           + (event_time - earlier.event_time) * (along - earlier.progress) / (progress - earlier.progress) AS passed_ms
FROM steps JOIN stops USING (route_id, direction_id)
WHERE earlier.route_id = route_id AND earlier.direction_id = direction_id AND event_time - earlier.event_time <= 600000
  AND along > earlier.progress AND along <= progress
