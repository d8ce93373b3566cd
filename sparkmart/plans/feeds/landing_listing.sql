WITH split AS (
    SELECT *, regexp_extract(object_key, '^([a-z_]+)_([0-9-]+)\.csv$', ['name', 'day']) AS part FROM landing_objects
), formed AS (
    SELECT *, CASE WHEN regexp_full_match(part.day, '\d{4}-\d\d-\d\d') THEN 'iso'
                   WHEN regexp_full_match(part.day, '\d{4}-\d\d-\d') THEN 'unpadded'
                   WHEN regexp_full_match(part.day, '\d{8}') THEN 'compact' END AS form,
              replace(part.day, '-', '') AS digits
    FROM split
), dated AS (
    SELECT *, CASE WHEN form IS NOT NULL AND digits >= '0001'
                   THEN TRY_CAST(concat_ws('-', digits[:4], digits[5:6], digits[7:]) AS DATE) END AS file_date
    FROM formed
)
SELECT bucket_name, object_key, size_bytes, modified_at,
       CASE WHEN file_date IS NOT NULL THEN part.name END AS table_name, file_date,
       CASE WHEN file_date IS NOT NULL THEN form END AS date_form
FROM dated
