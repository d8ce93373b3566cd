WITH RECURSIVE vehicles AS (
    SELECT id, leading_vehicle_id AS leader
    FROM bus_status
    WHERE event_time > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time DESC, record_id DESC) = 1
), chains AS (
    SELECT id, id AS head_id, 0 AS hops FROM vehicles WHERE leader IS NULL OR leader NOT IN (SELECT id FROM vehicles)
    UNION ALL
    SELECT v.id, c.head_id, c.hops + 1 FROM chains c JOIN vehicles v ON v.leader = c.id
)
SELECT id, head_id, hops, nullif(count(head_id) OVER (PARTITION BY head_id), 0) AS chain_size, head_id IS NULL AS is_circular
FROM vehicles LEFT JOIN chains USING (id)
