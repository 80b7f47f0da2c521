-- One row per document.
WITH lines AS (
    SELECT *,
        CAST(invoice_timestamp AS DATE) AS transaction_date,
        CAST(DATE_TRUNC('month', CAST(invoice_timestamp AS DATE)) AS DATE) AS transaction_month,
        CASE WHEN is_cancelled THEN 'cancellation'
             WHEN quantity > 0 AND unit_price > 0 THEN 'sale'
             ELSE 'other_adjustment' END AS row_class
    FROM invoice_lines
)
SELECT
    invoice,
    COUNT(*) AS line_count,
    COUNT(*) FILTER (WHERE row_class = 'sale') AS sale_lines,
    COUNT(*) FILTER (WHERE row_class = 'cancellation') AS cancellation_lines,
    COUNT(*) FILTER (WHERE row_class = 'other_adjustment') AS adjustment_lines,
    CAST(COALESCE(SUM(line_amount) FILTER (WHERE row_class = 'sale'), 0) AS DECIMAL(38, 3)) AS gross_sales,
    CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38, 3)) AS net_recorded_value,
    COUNT(DISTINCT customer_id) AS customer_count,
    BOOL_OR(customer_id IS NULL) AS has_anonymous_lines,
    COUNT(DISTINCT country) AS country_count,
    MIN(invoice_timestamp) AS first_timestamp,
    MAX(invoice_timestamp) AS last_timestamp
FROM lines
GROUP BY invoice
