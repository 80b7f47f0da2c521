-- Known-customer orders, new orders and active customers per calendar day of the order.
WITH orders AS (
    SELECT customer_id, invoice, MIN(invoice_timestamp) AS order_timestamp
    FROM invoice_lines
    WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
    GROUP BY customer_id, invoice
), typed AS (
    SELECT *,
        ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_timestamp, invoice) AS n
    FROM orders
)
SELECT
    CAST(order_timestamp AS DATE) AS order_date,
    COUNT(*) AS known_customer_orders,
    COUNT(*) FILTER (WHERE n = 1) AS new_customer_orders,
    COUNT(DISTINCT customer_id) AS active_known_customers
FROM typed
GROUP BY 1
