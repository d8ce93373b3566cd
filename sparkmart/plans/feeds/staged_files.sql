-- The files of feed_lines that are named after one of the five feeds and a real date.
SELECT * FROM (
    SELECT DISTINCT file_name, split_part(file_name, '_', 1) AS feed, TRY_CAST(file_name[-14:-5] AS DATE) AS file_date
    FROM feed_lines
    WHERE regexp_full_match(file_name, '(calendar|inventory|product|sales|store)_\d{4}-\d\d-\d\d\.csv')
)
WHERE file_date >= DATE '0001-01-01'
