-- Lines of the later delivery that repeat loaded lines.
WITH late AS (
    SELECT invoice, stock_code, description, quantity, invoice_timestamp, unit_price,
           customer_id, country, is_cancelled, line_amount, COUNT(*) AS late_occurrences
    FROM late_invoice_lines GROUP BY ALL
), loaded AS (
    SELECT invoice, stock_code, description, quantity, invoice_timestamp, unit_price,
           customer_id, country, is_cancelled, line_amount, COUNT(*) AS loaded_occurrences
    FROM invoice_lines GROUP BY ALL
)
SELECT l.invoice, l.stock_code, l.description, l.quantity, l.invoice_timestamp, l.unit_price,
       l.customer_id, l.country, l.is_cancelled, l.line_amount, late_occurrences, loaded_occurrences
FROM late l JOIN loaded o
  ON l.invoice IS NOT DISTINCT FROM o.invoice AND l.stock_code IS NOT DISTINCT FROM o.stock_code
 AND l.description IS NOT DISTINCT FROM o.description AND l.quantity IS NOT DISTINCT FROM o.quantity
 AND l.invoice_timestamp IS NOT DISTINCT FROM o.invoice_timestamp
 AND l.unit_price IS NOT DISTINCT FROM o.unit_price AND l.customer_id IS NOT DISTINCT FROM o.customer_id
 AND l.country IS NOT DISTINCT FROM o.country AND l.is_cancelled IS NOT DISTINCT FROM o.is_cancelled
 AND l.line_amount IS NOT DISTINCT FROM o.line_amount
