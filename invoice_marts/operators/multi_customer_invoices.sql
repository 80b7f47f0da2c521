-- Documents naming more than one customer or market.
SELECT
    invoice,
    COUNT(DISTINCT customer_id) AS customer_count,
    COUNT(DISTINCT country) AS country_count,
    BOOL_OR(customer_id IS NULL) AS has_anonymous_lines,
    COUNT(*) AS line_count
FROM invoice_lines
GROUP BY invoice
HAVING COUNT(DISTINCT customer_id) > 1 OR COUNT(DISTINCT country) > 1
