WITH places AS (
    SELECT store_key, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
    FROM retail_store
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_key ORDER BY latitude, longitude) = 1
), stock AS (
    SELECT * FROM {{stock_days}} LEFT JOIN places USING (store_key)
), offers AS (
    SELECT o.store_key, prod_key, cal_dt, d.store_key AS donor_store_key, d.on_hand AS donor_on_hand,
           2 * 6371 * asin(sqrt(least(1, sin(radians(d.lat - o.lat) / 2) ** 2
               + cos(radians(o.lat)) * cos(radians(d.lat)) * sin(radians(d.lon - o.lon) / 2) ** 2))) AS distance_km
    FROM stock o JOIN stock d USING (prod_key, cal_dt)
    WHERE o.is_out AND o.lat IS NOT NULL AND NOT d.is_out AND d.on_hand > 0 AND d.lat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o.store_key, prod_key, cal_dt ORDER BY distance_km, d.store_key) = 1
)
SELECT store_key, prod_key, cal_dt, donor_store_key, donor_on_hand, distance_km
FROM stock LEFT JOIN offers USING (store_key, prod_key, cal_dt)
WHERE is_out
