-- Share of gross sales from anonymous buyers per month.
WITH sales AS (
    SELECT *, CAST(DATE_TRUNC('month', CAST(invoice_timestamp AS DATE)) AS DATE) AS transaction_month
    FROM invoice_lines
    WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0
), per_month AS (
    SELECT
        transaction_month,
        CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38, 3)) AS gross_sales,
        CAST(COALESCE(SUM(line_amount) FILTER (WHERE customer_id IS NULL), 0) AS DECIMAL(38, 3)) AS anonymous_gross_sales,
        CAST(COALESCE(SUM(line_amount) FILTER (WHERE customer_id IS NOT NULL), 0) AS DECIMAL(38, 3)) AS known_gross_sales,
        COUNT(DISTINCT invoice) FILTER (WHERE customer_id IS NULL) AS anonymous_completed_orders
    FROM sales
    GROUP BY transaction_month
)
SELECT *,
    ROUND(100.0::DOUBLE * CAST(anonymous_gross_sales AS DOUBLE)
          / NULLIF(CAST(gross_sales AS DOUBLE), 0), 2) AS anonymous_share_pct
FROM per_month
