-- Every poll with the list of its records, null unless it succeeded with a JSON array or object.
SELECT *, CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]') WHEN 'OBJECT' THEN [document] END AS records
FROM (SELECT *, CASE WHEN status_code BETWEEN 200 AND 299 AND json_valid(body) THEN body::JSON END AS document FROM bus_polls)
