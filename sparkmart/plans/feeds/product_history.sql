WITH snapshots AS (
    SELECT *, row_number() OVER (ORDER BY file_date) AS snapshot_no FROM {{staged_files}} WHERE feed = 'product'
), states AS (
    SELECT snapshot_no, file_date, TRY_CAST(f[1] AS BIGINT) AS prod_key, f[2] AS prod_name,
           TRY_CAST(f[6] AS INTEGER) AS status_code, TRY_CAST(f[8] AS BIGINT) AS category_key
    FROM {{checked_lines}} JOIN snapshots USING (file_name)
    WHERE outcome = 'loaded' AND f[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_no, prod_key ORDER BY line_no DESC) = 1
), runs AS (
    SELECT prod_key, prod_name, status_code, category_key, min(file_date) AS valid_from, max(snapshot_no) AS last_no
    FROM (
        SELECT *, snapshot_no - row_number() OVER (
            PARTITION BY prod_key, prod_name, status_code, category_key ORDER BY snapshot_no) AS run
        FROM states
    )
    GROUP BY prod_key, prod_name, status_code, category_key, run
)
SELECT prod_key, (row_number() OVER (PARTITION BY prod_key ORDER BY valid_from))::INTEGER AS version_no,
       prod_name, status_code, category_key, valid_from, snapshots.file_date AS valid_to
FROM runs LEFT JOIN snapshots ON snapshot_no = last_no + 1
