-- NULL counts per non-nullable contract column.
WITH counts AS (
    SELECT 'invoice' AS column_name, COUNT(*) FILTER (WHERE invoice IS NULL) AS null_rows FROM invoice_lines
    UNION ALL SELECT 'stock_code', COUNT(*) FILTER (WHERE stock_code IS NULL) FROM invoice_lines
    UNION ALL SELECT 'description', COUNT(*) FILTER (WHERE description IS NULL) FROM invoice_lines
    UNION ALL SELECT 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM invoice_lines
    UNION ALL SELECT 'invoice_timestamp', COUNT(*) FILTER (WHERE invoice_timestamp IS NULL) FROM invoice_lines
    UNION ALL SELECT 'unit_price', COUNT(*) FILTER (WHERE unit_price IS NULL) FROM invoice_lines
    UNION ALL SELECT 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM invoice_lines
    UNION ALL SELECT 'country', COUNT(*) FILTER (WHERE country IS NULL) FROM invoice_lines
    UNION ALL SELECT 'is_cancelled', COUNT(*) FILTER (WHERE is_cancelled IS NULL) FROM invoice_lines
    UNION ALL SELECT 'line_amount', COUNT(*) FILTER (WHERE line_amount IS NULL) FROM invoice_lines
)
SELECT c.column_name, n.null_rows, n.null_rows > 0 AS violation
FROM curated_contract c JOIN counts n USING (column_name)
WHERE NOT c.nullable
