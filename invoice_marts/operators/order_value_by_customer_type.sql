-- Orders and order value of new and repeat orders per order month.
WITH orders AS (
    SELECT
        customer_id,
        invoice,
        MIN(invoice_timestamp) AS order_timestamp,
        CAST(DATE_TRUNC('month', CAST(MIN(invoice_timestamp) AS DATE)) AS DATE) AS order_month,
        SUM(line_amount) AS order_value
    FROM invoice_lines
    WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
    GROUP BY customer_id, invoice
), typed AS (
    SELECT *,
        CASE WHEN ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_timestamp, invoice) = 1
             THEN 'new' ELSE 'repeat' END AS customer_order_type
    FROM orders
), per_type AS (
    SELECT order_month, customer_order_type, COUNT(*) AS orders,
           CAST(SUM(order_value) AS DECIMAL(38, 3)) AS order_value
    FROM typed
    GROUP BY order_month, customer_order_type
)
SELECT *, ROUND(CAST(order_value AS DOUBLE) / NULLIF(orders, 0), 3) AS average_order_value
FROM per_type
