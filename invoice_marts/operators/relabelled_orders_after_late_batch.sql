-- Orders whose number changes once the later delivery is loaded.
WITH before AS (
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
) SELECT * FROM numbered
), after AS (
    WITH orders AS (
    SELECT
        customer_id,
        invoice,
        MIN(invoice_timestamp) AS order_timestamp,
        CAST(DATE_TRUNC('month', CAST(MIN(invoice_timestamp) AS DATE)) AS DATE) AS order_month,
        CAST(SUM(line_amount) AS DECIMAL(38, 3)) AS order_value
    FROM (SELECT * FROM invoice_lines UNION ALL SELECT * FROM late_invoice_lines)
    WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
    GROUP BY customer_id, invoice
), numbered AS (
    SELECT *,
        CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_timestamp, invoice) AS BIGINT)
            AS customer_order_number
    FROM orders
) SELECT * FROM numbered
)
SELECT b.customer_id, b.invoice,
       b.customer_order_number AS number_before, a.customer_order_number AS number_after,
       CASE WHEN b.customer_order_number = 1 THEN 'new' ELSE 'repeat' END AS type_before,
       CASE WHEN a.customer_order_number = 1 THEN 'new' ELSE 'repeat' END AS type_after
FROM before b JOIN after a USING (customer_id, invoice)
WHERE b.customer_order_number <> a.customer_order_number
