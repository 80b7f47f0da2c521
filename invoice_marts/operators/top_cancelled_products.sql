-- The ten stock codes with the largest absolute cancellation value.
WITH per_code AS (
    SELECT
        stock_code,
        CAST(SUM(ABS(line_amount)) AS DECIMAL(38, 3)) AS cancellation_value,
        CAST(SUM(ABS(CAST(quantity AS BIGINT))) AS BIGINT) AS cancelled_quantity,
        COUNT(*) AS cancellation_lines,
        COUNT(DISTINCT invoice) AS cancellation_documents
    FROM invoice_lines
    WHERE is_cancelled
    GROUP BY stock_code
)
SELECT
    CAST(ROW_NUMBER() OVER (ORDER BY cancellation_value DESC, stock_code) AS INTEGER) AS cancel_rank,
    stock_code, cancellation_value, cancelled_quantity, cancellation_lines, cancellation_documents
FROM per_code
ORDER BY cancellation_value DESC, stock_code
LIMIT 10
