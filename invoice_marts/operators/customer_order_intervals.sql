-- Seconds between consecutive orders of a known customer.
WITH orders AS (
    SELECT
        customer_id,
        invoice,
        MIN(invoice_timestamp) AS order_timestamp,
        CAST(DATE_TRUNC('month', CAST(MIN(invoice_timestamp) AS DATE)) AS DATE) AS order_month,
        CAST(SUM(line_amount) AS DECIMAL(38, 3)) AS order_value
    FROM invoice_lines
    WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
    GROUP BY customer_id, invoice
), numbered AS (
    SELECT *,
        CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_timestamp, invoice) AS BIGINT)
            AS customer_order_number
    FROM orders
)
SELECT
    cur.customer_id,
    cur.invoice,
    cur.customer_order_number,
    CAST(DATE_SUB('second', prev.order_timestamp, cur.order_timestamp) AS BIGINT) AS seconds_since_previous
FROM numbered cur
JOIN numbered prev
  ON prev.customer_id = cur.customer_id AND prev.customer_order_number = cur.customer_order_number - 1
