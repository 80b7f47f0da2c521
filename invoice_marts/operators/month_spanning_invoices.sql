-- Completed orders whose sale lines span months.
WITH sales AS (
    SELECT *, CAST(DATE_TRUNC('month', CAST(invoice_timestamp AS DATE)) AS DATE) AS m
    FROM invoice_lines
    WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0
)
SELECT invoice, MIN(m) AS first_month, MAX(m) AS last_month, COUNT(DISTINCT m) AS month_count,
       CAST(SUM(line_amount) AS DECIMAL(38, 3)) AS gross_sales
FROM sales
GROUP BY invoice
HAVING COUNT(DISTINCT m) >= 2
