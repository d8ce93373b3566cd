WITH RECURSIVE standing AS (
    SELECT *, floor(lat * 2000)::INTEGER AS y, floor(lon * 2000)::INTEGER AS x FROM {{standing_rows}}
), dense AS (
    SELECT y, x FROM standing GROUP BY y, x HAVING count(*) >= 3
), around AS (
    SELECT *, x + unnest([-1, 0, 1]) AS next_x FROM (SELECT *, y + unnest([-1, 0, 1]) AS next_y FROM dense)
), reachable AS (
    SELECT y, x, [y, x] AS origin FROM dense
    UNION
    SELECT a.y, a.x, r.origin FROM reachable r JOIN around a ON a.next_y = r.y AND a.next_x = r.x WHERE r.origin < [a.y, a.x]
)
SELECT name[1] AS cell_y, name[2] AS cell_x, count(DISTINCT [y, x]) AS cell_count, count(*) AS report_count,
       count(DISTINCT route_id) AS routes, avg(lat) AS lat, avg(lon) AS lon
FROM standing JOIN (SELECT y, x, min(origin) AS name FROM reachable GROUP BY y, x) USING (y, x)
GROUP BY name
