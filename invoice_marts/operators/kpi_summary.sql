-- Headline totals over all invoice lines, in one row.
WITH lines AS (
    SELECT *,
        CASE WHEN is_cancelled THEN 'cancellation'
             WHEN quantity > 0 AND unit_price > 0 THEN 'sale'
             ELSE 'other_adjustment' END AS row_class
    FROM invoice_lines
), totals AS (
    SELECT
        COUNT(*) AS curated_rows,
        COUNT(*) FILTER (WHERE row_class = 'sale') AS sale_rows,
        COUNT(*) FILTER (WHERE row_class = 'cancellation') AS cancellation_rows,
        COUNT(*) FILTER (WHERE row_class = 'other_adjustment') AS adjustment_rows,
        CAST(COALESCE(SUM(line_amount) FILTER (WHERE row_class = 'sale'), 0) AS DECIMAL(38, 3)) AS gross_sales,
        CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38, 3)) AS net_recorded_value,
        COUNT(DISTINCT invoice) FILTER (WHERE row_class = 'sale') AS completed_orders,
        COUNT(DISTINCT invoice) FILTER (WHERE row_class = 'cancellation') AS cancellation_documents,
        COUNT(DISTINCT customer_id) FILTER (WHERE row_class = 'sale') AS known_customers,
        MIN(CAST(invoice_timestamp AS DATE)) AS first_transaction_date,
        MAX(CAST(invoice_timestamp AS DATE)) AS last_transaction_date
    FROM lines
)
SELECT
    curated_rows, sale_rows, cancellation_rows, adjustment_rows,
    gross_sales, net_recorded_value, completed_orders,
    ROUND(CAST(gross_sales AS DOUBLE) / NULLIF(completed_orders, 0), 3) AS average_order_value,
    cancellation_documents,
    ROUND(100.0::DOUBLE * cancellation_documents
          / NULLIF(completed_orders + cancellation_documents, 0), 2) AS cancellation_document_rate_pct,
    known_customers, first_transaction_date, last_transaction_date
FROM totals
