-- Monthly sales measures per exact country text.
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
    country,
    transaction_month,
    CAST(COALESCE(SUM(line_amount) FILTER (WHERE row_class = 'sale'), 0) AS DECIMAL(38, 3)) AS gross_sales,
    CAST(COALESCE(SUM(ABS(line_amount)) FILTER (WHERE row_class = 'cancellation'), 0) AS DECIMAL(38, 3)) AS cancellation_value,
    CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38, 3)) AS net_recorded_value,
    COUNT(DISTINCT invoice) FILTER (WHERE row_class = 'sale') AS completed_orders,
    COUNT(DISTINCT invoice) FILTER (WHERE row_class = 'cancellation') AS cancellation_documents,
    COUNT(DISTINCT customer_id) FILTER (WHERE row_class = 'sale') AS known_customers
FROM lines
GROUP BY country, transaction_month
