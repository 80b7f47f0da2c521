-- The five headline cards.
WITH lines AS (
    SELECT *,
        CAST(invoice_timestamp AS DATE) AS transaction_date,
        CAST(DATE_TRUNC('month', CAST(invoice_timestamp AS DATE)) AS DATE) AS transaction_month,
        CASE WHEN is_cancelled THEN 'cancellation'
             WHEN quantity > 0 AND unit_price > 0 THEN 'sale'
             ELSE 'other_adjustment' END AS row_class
    FROM invoice_lines
), totals AS (
    SELECT
        CAST(COALESCE(SUM(line_amount) FILTER (WHERE row_class = 'sale'), 0) AS DECIMAL(38, 3)) AS gross_sales,
        COUNT(DISTINCT invoice) FILTER (WHERE row_class = 'sale') AS completed_orders,
        COUNT(DISTINCT invoice) FILTER (WHERE row_class = 'cancellation') AS cancellation_documents,
        COUNT(DISTINCT customer_id) FILTER (WHERE row_class = 'sale') AS known_customers
    FROM lines
)
SELECT
    gross_sales, completed_orders,
    ROUND(CAST(gross_sales AS DOUBLE) / NULLIF(completed_orders, 0), 3) AS average_order_value,
    known_customers,
    ROUND(100.0::DOUBLE * cancellation_documents
          / NULLIF(completed_orders + cancellation_documents, 0), 2) AS cancellation_document_rate_pct
FROM totals
