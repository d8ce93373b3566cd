-- The rows at 0 km/h with a valid position.
SELECT * FROM bus_status WHERE kph = 0 AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
