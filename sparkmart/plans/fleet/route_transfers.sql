WITH RECURSIVE served AS (
    SELECT route_id, floor(lat * 500) AS y, floor(lon * 500) AS x FROM {{standing_rows}} GROUP BY ALL HAVING count(*) >= 3
), links AS (
    SELECT DISTINCT a.route_id AS from_route, b.route_id AS to_route
    FROM served a JOIN served b USING (y, x)
    WHERE a.route_id <> b.route_id
), paths(from_route, to_route, transfers) USING KEY (from_route, to_route) AS (
    SELECT from_route, to_route, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.from_route, l.to_route, p.transfers + 1
    FROM paths p JOIN links l ON l.from_route = p.to_route
    WHERE l.to_route <> p.from_route
      AND NOT EXISTS (SELECT 1 FROM recurring.paths known WHERE known.from_route = p.from_route AND known.to_route = l.to_route)
)
SELECT * FROM paths
