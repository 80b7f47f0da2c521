-- Metadata-only summary of the landing area.
WITH inputs AS (
    SELECT file_path, footer_rows, footer_fields FROM landing_files
    WHERE lower(file_path) LIKE '%.parquet'
      AND NOT regexp_matches(file_path, '(^|/)[_.]')
), contract AS (
    SELECT list({'name': column_name, 'arrow_type': arrow_type, 'nullable': nullable}
                ORDER BY column_position) AS fields,
           list(column_name ORDER BY column_position) AS names
    FROM curated_contract
), checked AS (
    SELECT i.*, COALESCE(i.footer_fields = c.fields, FALSE) AS valid FROM inputs i, contract c
)
SELECT
    'curated_transactions' AS table_name,
    COUNT(*) AS file_count,
    COUNT(*) FILTER (WHERE valid) AS valid_file_count,
    COUNT(*) FILTER (WHERE NOT valid) AS invalid_file_count,
    CAST(COALESCE(SUM(footer_rows) FILTER (WHERE valid), 0) AS BIGINT) AS row_count,
    (SELECT names FROM contract) AS column_names
FROM checked
