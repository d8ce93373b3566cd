WITH elements AS (
    SELECT poll_id, floor(epoch(fetched_at))::BIGINT * 1000 AS event_time,
           (generate_subscripts(records, 1) - 1)::INTEGER AS element_no, unnest(records) AS record
    FROM {{poll_bodies}}
), named AS (
    SELECT *, [replace(lower(name), '_', '') FOR name IN json_keys(record)] AS names, json_extract(record, '$.*') AS members
    FROM elements
    WHERE json_type(record) = 'OBJECT'
), matched AS (
    SELECT *, [members[list_position(names, name)]
               FOR name IN ['id', 'routeid', 'directionid', 'predictable', 'secssincereport', 'kph', 'heading', 'lat', 'lon',
                            'leadingvehicleid']] AS found,
           [member ->> '$' FOR member IN found] AS texts,
           [CASE WHEN regexp_full_match(t, '-?\d+') THEN t END FOR t IN texts] AS integers,
           [CASE WHEN regexp_full_match(t, '-?\d+(\.\d+)?([eE][-+]?\d+)?') AND isfinite(TRY_CAST(t AS DOUBLE)) THEN t END
            FOR t IN texts] AS numbers
    FROM named
), typed AS (
    SELECT poll_id, element_no, TRY_CAST(integers[1] AS BIGINT) AS id, TRY_CAST(integers[2] AS BIGINT) AS route_id,
           CASE WHEN json_type(found[3]) = 'VARCHAR' THEN texts[3] END AS direction_id,
           CASE WHEN json_type(found[4]) = 'BOOLEAN' THEN (texts[4] = 'true')::SMALLINT
                ELSE TRY_CAST(integers[4] AS SMALLINT) END AS predictable,
           TRY_CAST(integers[5] AS INTEGER) AS secs_since_report, TRY_CAST(integers[6] AS INTEGER) AS kph,
           TRY_CAST(integers[7] AS INTEGER) AS heading, numbers[8]::DOUBLE AS lat, numbers[9]::DOUBLE AS lon,
           TRY_CAST(integers[10] AS BIGINT) AS leading_vehicle_id, event_time, list_count(texts) AS given
    FROM matched
)
SELECT * EXCLUDE (given)
FROM typed
WHERE list_count([id, route_id, secs_since_report, kph, lat, lon]) = 6
  AND 6 + list_count([length(direction_id), predictable, heading, leading_vehicle_id]) = given
