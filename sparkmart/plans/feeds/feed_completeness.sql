SELECT bucket_name, file_date, count(size_bytes)::INTEGER AS feeds_present, count(size_bytes) = 5 AS is_ready,
       (count(*) FILTER (size_bytes = 0))::INTEGER AS empty_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM {{owed_files}} LEFT JOIN landing_objects USING (bucket_name, object_key)
GROUP BY bucket_name, file_date
