-- How monthly figures change when the later delivery is added.
WITH before AS (
    SELECT CAST(DATE_TRUNC('month', CAST(invoice_timestamp AS DATE)) AS DATE) AS transaction_month,
           CAST(COALESCE(SUM(line_amount) FILTER (WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0), 0) AS DECIMAL(38, 3)) AS gross,
           CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38, 3)) AS net,
           COUNT(DISTINCT invoice) FILTER (WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0) AS orders
    FROM invoice_lines GROUP BY 1
), after AS (
    SELECT CAST(DATE_TRUNC('month', CAST(invoice_timestamp AS DATE)) AS DATE) AS transaction_month,
           CAST(COALESCE(SUM(line_amount) FILTER (WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0), 0) AS DECIMAL(38, 3)) AS gross,
           CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38, 3)) AS net,
           COUNT(DISTINCT invoice) FILTER (WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0) AS orders
    FROM (SELECT * FROM invoice_lines UNION ALL SELECT * FROM late_invoice_lines) GROUP BY 1
)
SELECT a.transaction_month,
       CAST(a.gross - COALESCE(b.gross, 0) AS DECIMAL(38, 3)) AS gross_sales_delta,
       CAST(a.net - COALESCE(b.net, 0) AS DECIMAL(38, 3)) AS net_recorded_value_delta,
       CAST(a.orders - COALESCE(b.orders, 0) AS BIGINT) AS completed_orders_delta,
       b.transaction_month IS NULL AS is_new_month
FROM after a LEFT JOIN before b USING (transaction_month)
