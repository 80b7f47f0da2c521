-- Stock codes with only adjustment rows.
WITH lines AS (
    SELECT *,
        CAST(invoice_timestamp AS DATE) AS transaction_date,
        CAST(DATE_TRUNC('month', CAST(invoice_timestamp AS DATE)) AS DATE) AS transaction_month,
        CASE WHEN is_cancelled THEN 'cancellation'
             WHEN quantity > 0 AND unit_price > 0 THEN 'sale'
             ELSE 'other_adjustment' END AS row_class
    FROM invoice_lines
)
SELECT stock_code, COUNT(*) AS line_count, CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38, 3)) AS net_recorded_value
FROM lines
GROUP BY stock_code
HAVING COUNT(*) FILTER (WHERE row_class <> 'other_adjustment') = 0
