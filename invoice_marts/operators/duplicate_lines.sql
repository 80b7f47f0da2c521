-- Lines identical in all ten columns occurring more than once.
SELECT
    invoice, stock_code, description, quantity, invoice_timestamp, unit_price,
    customer_id, country, is_cancelled, line_amount, COUNT(*) AS occurrences
FROM invoice_lines
GROUP BY ALL
HAVING COUNT(*) >= 2
