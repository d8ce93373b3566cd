-- The data lines with their unquoted fields (null if empty), and whether all their quotes close.
SELECT file_name, line_no, line_text,
       list_bool_and([len(string_split(field, '"')) % 2 = 1 FOR field IN written]) AS is_sound,
       [nullif(CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN written] AS f
FROM (SELECT *, regexp_extract_all(line_text || ',', '((?:"(?:[^"]|"")*")?[^,]*),', 1) AS written FROM feed_lines)
WHERE line_no > 1
