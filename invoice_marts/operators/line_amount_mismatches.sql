-- Rows whose line_amount differs from quantity times unit_price.
WITH checked AS (
    SELECT *, CAST(quantity * unit_price AS DECIMAL(38, 3)) AS expected_amount FROM invoice_lines
)
SELECT invoice, stock_code, quantity, unit_price, line_amount, expected_amount,
       CAST(line_amount - expected_amount AS DECIMAL(38, 3)) AS difference
FROM checked
WHERE line_amount <> expected_amount
