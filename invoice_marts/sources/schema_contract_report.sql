-- Differences between listed footers and the contract.
WITH inputs AS (
    SELECT file_path, footer_fields FROM landing_files
    WHERE lower(file_path) LIKE '%.parquet'
      AND NOT regexp_matches(file_path, '(^|/)[_.]')
), contract AS (
    SELECT column_position, column_name, arrow_type, nullable FROM curated_contract
), positions AS (
    SELECT file_path, footer_fields, p AS column_position
    FROM inputs,
         range(1, GREATEST(len(footer_fields), (SELECT MAX(column_position) FROM contract)) + 1) AS r(p)
    WHERE footer_fields IS NOT NULL
), compared AS (
    SELECT p.file_path, p.column_position,
           p.footer_fields[p.column_position] AS f, c.column_name, c.arrow_type, c.nullable,
           c.column_position IS NULL AS beyond, p.column_position > len(p.footer_fields) AS absent
    FROM positions p LEFT JOIN contract c ON c.column_position = p.column_position
), diffs AS (
    SELECT file_path, column_position,
        CASE WHEN beyond THEN 'extra'
             WHEN absent THEN 'missing'
             WHEN f.name IS DISTINCT FROM column_name THEN 'name'
             WHEN f.arrow_type IS DISTINCT FROM arrow_type THEN 'type'
             WHEN f.nullable IS DISTINCT FROM nullable THEN 'nullable' END AS problem,
        CASE WHEN beyond THEN NULL
             WHEN absent THEN column_name
             WHEN f.name IS DISTINCT FROM column_name THEN column_name
             WHEN f.arrow_type IS DISTINCT FROM arrow_type THEN arrow_type
             WHEN f.nullable IS DISTINCT FROM nullable THEN CAST(nullable AS VARCHAR) END AS expected,
        CASE WHEN beyond THEN f.name
             WHEN absent THEN NULL
             WHEN f.name IS DISTINCT FROM column_name THEN f.name
             WHEN f.arrow_type IS DISTINCT FROM arrow_type THEN f.arrow_type
             WHEN f.nullable IS DISTINCT FROM nullable THEN CAST(f.nullable AS VARCHAR) END AS actual
    FROM compared
)
SELECT file_path, CAST(column_position AS BIGINT) AS column_position, problem, expected, actual
FROM diffs WHERE problem IS NOT NULL
UNION ALL
SELECT file_path, NULL, 'unreadable', NULL, NULL FROM inputs WHERE footer_fields IS NULL
