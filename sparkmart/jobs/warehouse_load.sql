WITH counted AS (
    SELECT file_name, feed, file_date, count(line_no) AS data_lines, count(*) FILTER (outcome <> 'loaded') AS bad_lines,
           min(line_no) FILTER (outcome <> 'loaded') AS first_bad_line
    FROM {{staged_files}} LEFT JOIN {{checked_lines}} USING (file_name)
    GROUP BY ALL
)
SELECT file_name, feed, data_lines, bad_lines, first_bad_line,
       if(bad_lines = 0, 'loaded', 'aborted') AS status, if(bad_lines = 0, data_lines, 0) AS rows_loaded,
       bad_lines = 0 AND NOT EXISTS (
           SELECT 1 FROM counted later WHERE later.feed = c.feed AND later.bad_lines = 0 AND later.file_date > c.file_date
       ) AS is_current
FROM counted c
