WITH RECURSIVE offences AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time, record_id) AS place
    FROM bus_status
    WHERE event_time > 0 AND kph BETWEEN 51 AND 120
), walk AS (
    SELECT id, place, place AS alert_place, event_time AS alert_time FROM offences WHERE place = 1
    UNION ALL
    SELECT o.id, o.place, if(o.event_time - alert_time >= 600000, o.place, alert_place),
           if(o.event_time - alert_time >= 600000, o.event_time, alert_time)
    FROM walk JOIN offences o ON o.id = walk.id AND o.place = walk.place + 1
)
SELECT record_id, o.id, route_id, event_time, kph, count(*) - 1 AS suppressed
FROM walk JOIN offences o ON o.id = walk.id AND o.place = walk.alert_place
GROUP BY record_id, o.id, route_id, event_time, kph
