WITH landed AS (SELECT * FROM {{landing_listing}} WHERE date_form = 'iso')
SELECT bucket_name, feed, file_date, object_key AS expected_key,
       (SELECT max(l.file_date) FROM landed l
        WHERE l.bucket_name = owed.bucket_name AND l.table_name = owed.feed AND l.file_date < owed.file_date) AS last_landed_date
FROM {{owed_files}} AS owed ANTI JOIN landing_objects USING (bucket_name, object_key)
