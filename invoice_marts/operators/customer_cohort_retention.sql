-- Customers by month of first order, followed through later months.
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
), cohorts AS (
    SELECT customer_id, order_month AS cohort_month FROM numbered WHERE customer_order_number = 1
)
SELECT
    c.cohort_month,
    n.order_month,
    CAST(DATE_DIFF('month', c.cohort_month, n.order_month) AS INTEGER) AS months_since_cohort,
    COUNT(DISTINCT n.customer_id) AS active_customers,
    COUNT(*) AS orders,
    CAST(SUM(n.order_value) AS DECIMAL(38, 3)) AS order_value
FROM numbered n JOIN cohorts c USING (customer_id)
GROUP BY c.cohort_month, n.order_month
