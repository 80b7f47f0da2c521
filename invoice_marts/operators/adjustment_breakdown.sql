-- Other-adjustment rows per month and reason.
SELECT
    CAST(DATE_TRUNC('month', CAST(invoice_timestamp AS DATE)) AS DATE) AS transaction_month,
    CASE WHEN unit_price < 0 THEN 'negative_price'
         WHEN unit_price = 0 THEN 'zero_price'
         ELSE 'non_positive_quantity' END AS reason,
    COUNT(*) AS line_count,
    CAST(SUM(quantity) AS BIGINT) AS quantity_total,
    CAST(SUM(line_amount) AS DECIMAL(38, 3)) AS value,
    COUNT(*) FILTER (WHERE description IS NULL) AS missing_description_rows
FROM invoice_lines
WHERE NOT is_cancelled AND NOT (quantity > 0 AND unit_price > 0)
GROUP BY ALL
