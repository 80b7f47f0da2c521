-- Known-customer sale orders, numbered per customer by time then invoice text.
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
        ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_timestamp, invoice) AS customer_order_number
    FROM orders
)
SELECT customer_id, invoice, order_timestamp, order_month, order_value,
       CAST(customer_order_number AS BIGINT) AS customer_order_number,
       CASE WHEN customer_order_number = 1 THEN 'new' ELSE 'repeat' END AS customer_order_type
FROM numbered
