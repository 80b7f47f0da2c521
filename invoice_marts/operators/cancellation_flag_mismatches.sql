-- Documents whose flag disagrees with the C prefix.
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
    is_cancelled,
    COUNT(*) AS line_count,
    CAST(SUM(line_amount) AS DECIMAL(38, 3)) AS net_value,
    CASE WHEN MIN(row_class) = MAX(row_class) THEN MIN(row_class) ELSE 'mixed' END AS row_class
FROM lines
WHERE is_cancelled <> starts_with(invoice, 'C')
GROUP BY invoice, is_cancelled
