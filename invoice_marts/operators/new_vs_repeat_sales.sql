-- New and repeat customer sales per order month.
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
), typed AS (
    SELECT *, CASE WHEN customer_order_number = 1 THEN 'new' ELSE 'repeat' END AS customer_type FROM numbered
), months AS (SELECT DISTINCT order_month FROM typed), kinds AS (
    SELECT * FROM (VALUES ('new'), ('repeat')) AS k(customer_type)
)
SELECT
    m.order_month,
    k.customer_type,
    CAST(COALESCE((SELECT SUM(order_value) FROM typed t
                   WHERE t.order_month = m.order_month AND t.customer_type = k.customer_type), 0)
         AS DECIMAL(38, 3)) AS sales
FROM months m, kinds k
