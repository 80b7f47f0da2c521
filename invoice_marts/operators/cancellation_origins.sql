-- Every cancelled line with the customer's latest earlier sale of the same product.
WITH sold AS (
    SELECT customer_id, stock_code, invoice_timestamp, max(invoice) AS invoice
    FROM invoice_lines
    WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT c.invoice, c.stock_code, c.customer_id, c.invoice_timestamp, c.line_amount,
       s.invoice AS sale_invoice, s.invoice_timestamp AS sale_timestamp
FROM (SELECT * FROM invoice_lines WHERE is_cancelled) c
ASOF LEFT JOIN sold s
  ON c.customer_id = s.customer_id AND c.stock_code = s.stock_code
 AND c.invoice_timestamp >= s.invoice_timestamp
