-- Per exact country text: sales, orders, average order value, cancellations, customers.
WITH lines AS (
    SELECT *,
        CASE WHEN is_cancelled THEN 'cancellation'
             WHEN quantity > 0 AND unit_price > 0 THEN 'sale'
             ELSE 'other_adjustment' END AS row_class
    FROM invoice_lines
), per_country AS (
    SELECT
        country,
        CAST(COALESCE(SUM(line_amount) FILTER (WHERE row_class = 'sale'), 0) AS DECIMAL(38, 3)) AS gross_sales,
        COUNT(DISTINCT invoice) FILTER (WHERE row_class = 'sale') AS completed_orders,
        COUNT(DISTINCT invoice) FILTER (WHERE row_class = 'cancellation') AS cancellation_documents,
        CAST(COALESCE(SUM(ABS(line_amount)) FILTER (WHERE row_class = 'cancellation'), 0) AS DECIMAL(38, 3)) AS cancellation_value,
        COUNT(DISTINCT customer_id) FILTER (WHERE row_class = 'sale') AS known_customers,
        CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38, 3)) AS net_recorded_value
    FROM lines
    GROUP BY country
)
SELECT
    country, gross_sales, completed_orders,
    ROUND(CAST(gross_sales AS DOUBLE) / NULLIF(completed_orders, 0), 3) AS average_order_value,
    cancellation_documents, cancellation_value, known_customers, net_recorded_value
FROM per_country
ORDER BY gross_sales DESC, country
