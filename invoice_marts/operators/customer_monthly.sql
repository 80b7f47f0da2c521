-- Known-customer orders per month of their first line, split into new and repeat.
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
)
SELECT
    order_month,
    COUNT(DISTINCT customer_id) AS active_known_customers,
    COUNT(*) AS known_customer_orders,
    COUNT(*) FILTER (WHERE customer_order_type = 'new') AS new_customer_orders,
    COUNT(*) FILTER (WHERE customer_order_type = 'repeat') AS repeat_customer_orders,
    CAST(COALESCE(SUM(order_value) FILTER (WHERE customer_order_type = 'new'), 0) AS DECIMAL(38, 3)) AS new_customer_sales,
    CAST(COALESCE(SUM(order_value) FILTER (WHERE customer_order_type = 'repeat'), 0) AS DECIMAL(38, 3)) AS repeat_customer_sales
FROM typed
GROUP BY order_month
ORDER BY order_month
