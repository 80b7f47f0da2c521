-- The six count cards of the data-quality summary.
WITH lines AS (
    SELECT *,
        CAST(invoice_timestamp AS DATE) AS transaction_date,
        CAST(DATE_TRUNC('month', CAST(invoice_timestamp AS DATE)) AS DATE) AS transaction_month,
        CASE WHEN is_cancelled THEN 'cancellation'
             WHEN quantity > 0 AND unit_price > 0 THEN 'sale'
             ELSE 'other_adjustment' END AS row_class
    FROM invoice_lines
)
SELECT * FROM (
    SELECT 'curated_rows' AS metric, (SELECT COUNT(*) FROM lines) AS value
    UNION ALL SELECT 'sale_rows', (SELECT COUNT(*) FROM lines WHERE row_class = 'sale')
    UNION ALL SELECT 'cancellation_rows', (SELECT COUNT(*) FROM lines WHERE row_class = 'cancellation')
    UNION ALL SELECT 'adjustment_rows', (SELECT COUNT(*) FROM lines WHERE row_class = 'other_adjustment')
    UNION ALL SELECT 'missing_customer_id_rows', (SELECT COUNT(*) FROM lines WHERE customer_id IS NULL)
    UNION ALL SELECT 'missing_description_rows', (SELECT COUNT(*) FROM lines WHERE description IS NULL)
)
