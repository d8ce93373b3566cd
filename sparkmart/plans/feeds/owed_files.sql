-- The key that each bucket owes for each day of the period and each feed.
SELECT *, feed || '_' || file_date || '.csv' AS object_key
FROM (
    SELECT *, unnest(['calendar', 'inventory', 'product', 'sales', 'store']) AS feed
    FROM (
        SELECT bucket_name, unnest(generate_series(DATE '2023-07-13', DATE '2023-08-02', INTERVAL 1 DAY))::DATE AS file_date
        FROM (SELECT DISTINCT bucket_name FROM landing_objects)
    )
)
