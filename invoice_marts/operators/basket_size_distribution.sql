-- Completed orders counted by their number of sale lines.
WITH baskets AS (
    SELECT invoice, COUNT(*) AS sale_lines, SUM(line_amount) AS gross_sales
    FROM invoice_lines
    WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0
    GROUP BY invoice
)
SELECT sale_lines, COUNT(*) AS orders, CAST(SUM(gross_sales) AS DECIMAL(38, 3)) AS gross_sales
FROM baskets
GROUP BY sale_lines
