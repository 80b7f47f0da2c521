-- Units, value, orders and reach per stock code and exact market, over sale lines.
SELECT
    stock_code,
    country,
    CAST(SUM(quantity) AS BIGINT) AS quantity_sold,
    CAST(SUM(line_amount) AS DECIMAL(38, 3)) AS gross_sales,
    COUNT(DISTINCT invoice) AS completed_orders,
    COUNT(DISTINCT customer_id) AS known_customers
FROM invoice_lines
WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0
GROUP BY stock_code, country
