-- The data lines of the five feeds with their outcome and the place of their leftmost unfit field.
-- Column types: L bigint, I int, D date, R required date, B boolean, S text, a digit: that many decimal places.
WITH layouts(feed, types) AS (
    VALUES ('calendar', 'RSSSIIIIIII'), ('inventory', 'DLL22I2BD'), ('product', 'LS22SISLSLS'),
           ('sales', 'LLLDI2222222'), ('store', 'LSSSSSSSSSSSSB3LSLS66')
), checked AS (
    SELECT lines.*, is_sound AND len(f) = len(types) AS has_all_fields,
           list_position([
               CASE WHEN f[i] IS NULL THEN types[i] <> 'R'
                    WHEN types[i] = 'L' THEN regexp_full_match(f[i], '-?[0-9]+') AND TRY_CAST(f[i] AS BIGINT) IS NOT NULL
                    WHEN types[i] = 'I' THEN regexp_full_match(f[i], '-?[0-9]+') AND TRY_CAST(f[i] AS INTEGER) IS NOT NULL
                    WHEN types[i] IN ('D', 'R') THEN regexp_full_match(f[i], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[i] >= '0001'
                                                     AND TRY_CAST(f[i] AS DATE) IS NOT NULL
                    WHEN types[i] = 'B' THEN f[i] IN ('true', 'false')
                    WHEN types[i] = '2' THEN regexp_full_match(f[i], '-?0*[0-9]{1,36}(\.[0-9]{1,2})?')
                    WHEN types[i] = '3' THEN regexp_full_match(f[i], '-?0*[0-9]{1,16}(\.[0-9]{1,3})?')
                    WHEN types[i] = '6' THEN regexp_full_match(f[i], '-?0*[0-9]{1,13}(\.[0-9]{1,6})?')
                    ELSE true END
               FOR i IN generate_series(1, len(types))], false) AS bad_place
    FROM {{feed_fields}} AS lines JOIN layouts ON split_part(file_name, '_', 1) = feed
)
SELECT *, CASE WHEN NOT has_all_fields THEN 'field_count' WHEN bad_place > 0 THEN 'bad_value' ELSE 'loaded' END AS outcome
FROM checked
