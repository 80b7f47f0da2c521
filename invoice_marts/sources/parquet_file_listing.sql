-- Landing objects a curated read includes.
SELECT
    file_path,
    starts_with(file_path, 's3://') AS is_remote,
    TRY_CAST(NULLIF(regexp_extract(file_path, '(^|/)batch_date=(\d{4}-\d{2}-\d{2})(/|$)', 2), '') AS DATE) AS batch_date,
    footer_rows
FROM landing_files
WHERE lower(file_path) LIKE '%.parquet'
      AND NOT regexp_matches(file_path, '(^|/)[_.]')
