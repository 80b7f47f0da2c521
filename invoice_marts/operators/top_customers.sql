-- The ten known customers with the largest total order value.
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
), totals AS (
    SELECT customer_id, CAST(SUM(order_value) AS DECIMAL(38, 3)) AS total_order_value, COUNT(*) AS order_count
    FROM numbered
    GROUP BY customer_id
)
SELECT
    CAST(ROW_NUMBER() OVER (ORDER BY total_order_value DESC, customer_id) AS INTEGER) AS customer_rank,
    customer_id, total_order_value, order_count
FROM totals
ORDER BY total_order_value DESC, customer_id
LIMIT 10
