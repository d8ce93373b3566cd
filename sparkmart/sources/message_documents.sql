-- Every message with its value as JSON, null unless that is a valid object.
SELECT *, CASE WHEN regexp_matches(text, '^\s*\{') AND json_valid(text) THEN text::JSON END AS document
FROM (SELECT *, TRY(decode(msg_value)) AS text FROM bus_changes)
