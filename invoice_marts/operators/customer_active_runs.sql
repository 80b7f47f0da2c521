-- Unbroken runs of months in which a known customer ordered.
WITH placed AS (
    SELECT customer_id, invoice, min(invoice_timestamp) AS placed_at, sum(line_amount) AS order_value
    FROM invoice_lines
    WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT customer_id, date_trunc('month', placed_at)::DATE AS order_month, count(*) AS orders, sum(order_value) AS order_value
    FROM placed
    GROUP BY ALL
),
starts AS (
    SELECT *, CASE WHEN lag(order_month) OVER (PARTITION BY customer_id ORDER BY order_month)
                        = order_month - INTERVAL 1 MONTH THEN 0 ELSE 1 END AS starts_run
    FROM months
),
runs AS (
    SELECT *, sum(starts_run) OVER (PARTITION BY customer_id ORDER BY order_month) AS run
    FROM starts
)
SELECT customer_id, min(order_month) AS first_month, max(order_month) AS last_month,
       count(*) AS active_months, sum(orders)::BIGINT AS orders, sum(order_value)::DECIMAL(38,3) AS order_value
FROM runs
GROUP BY customer_id, run
