-- Sales measures for every combination of month, market and product, and all their totals.
SELECT date_trunc('month', invoice_timestamp)::DATE AS transaction_month, country, stock_code,
       coalesce(sum(line_amount) FILTER (NOT is_cancelled AND quantity > 0 AND unit_price > 0), 0)::DECIMAL(38,3) AS gross_sales,
       coalesce(sum(abs(line_amount)) FILTER (is_cancelled), 0)::DECIMAL(38,3) AS cancellation_value,
       sum(line_amount)::DECIMAL(38,3) AS net_recorded_value,
       count(DISTINCT invoice) FILTER (NOT is_cancelled AND quantity > 0 AND unit_price > 0) AS completed_orders,
       count(DISTINCT invoice) FILTER (is_cancelled) AS cancellation_documents,
       count(DISTINCT customer_id) FILTER (NOT is_cancelled AND quantity > 0 AND unit_price > 0) AS known_customers
FROM invoice_lines
GROUP BY CUBE (date_trunc('month', invoice_timestamp)::DATE, country, stock_code)
HAVING count(*) > 0
