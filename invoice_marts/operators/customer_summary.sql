-- Lifetime order profile per known customer.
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
    customer_id,
    COUNT(*) AS order_count,
    MIN(order_timestamp) AS first_order_timestamp,
    MAX(order_timestamp) AS last_order_timestamp,
    CAST(SUM(order_value) AS DECIMAL(38, 3)) AS total_order_value,
    COUNT(DISTINCT order_month) AS active_months
FROM numbered
GROUP BY customer_id
