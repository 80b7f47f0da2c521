-- Cancellation document rate per month.
WITH lines AS (
    SELECT *,
        CAST(invoice_timestamp AS DATE) AS transaction_date,
        CAST(DATE_TRUNC('month', CAST(invoice_timestamp AS DATE)) AS DATE) AS transaction_month,
        CASE WHEN is_cancelled THEN 'cancellation'
             WHEN quantity > 0 AND unit_price > 0 THEN 'sale'
             ELSE 'other_adjustment' END AS row_class
    FROM invoice_lines
), per_month AS (
    SELECT
        transaction_month,
        COUNT(DISTINCT invoice) FILTER (WHERE row_class = 'sale') AS completed_orders,
        COUNT(DISTINCT invoice) FILTER (WHERE row_class = 'cancellation') AS cancellation_documents
    FROM lines
    GROUP BY transaction_month
)
SELECT
    transaction_month, completed_orders, cancellation_documents,
    ROUND(100.0::DOUBLE * cancellation_documents
          / NULLIF(completed_orders + cancellation_documents, 0), 2) AS cancellation_document_rate_pct
FROM per_month
