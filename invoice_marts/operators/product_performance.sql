-- Per stock code with any sale or cancellation: units, value, reach and latest description.
WITH lines AS (
    SELECT *,
        CASE WHEN is_cancelled THEN 'cancellation'
             WHEN quantity > 0 AND unit_price > 0 THEN 'sale'
             ELSE 'other_adjustment' END AS row_class
    FROM invoice_lines
), latest AS (
    SELECT stock_code, MAX(description) AS description
    FROM (
        SELECT stock_code, description, invoice_timestamp,
               MAX(invoice_timestamp) OVER (PARTITION BY stock_code) AS latest_ts
        FROM lines
        WHERE description IS NOT NULL
    )
    WHERE invoice_timestamp = latest_ts
    GROUP BY stock_code
), measures AS (
    SELECT
        stock_code,
        CAST(COALESCE(SUM(quantity) FILTER (WHERE row_class = 'sale'), 0) AS BIGINT) AS quantity_sold,
        CAST(COALESCE(SUM(line_amount) FILTER (WHERE row_class = 'sale'), 0) AS DECIMAL(38, 3)) AS gross_sales,
        COUNT(DISTINCT invoice) FILTER (WHERE row_class = 'sale') AS completed_orders,
        COUNT(DISTINCT customer_id) FILTER (WHERE row_class = 'sale') AS known_customers,
        CAST(COALESCE(SUM(ABS(CAST(quantity AS BIGINT))) FILTER (WHERE row_class = 'cancellation'), 0) AS BIGINT) AS cancelled_quantity,
        CAST(COALESCE(SUM(ABS(line_amount)) FILTER (WHERE row_class = 'cancellation'), 0) AS DECIMAL(38, 3)) AS cancellation_value,
        CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38, 3)) AS net_recorded_value
    FROM lines
    GROUP BY stock_code
    HAVING COUNT(*) FILTER (WHERE row_class IN ('sale', 'cancellation')) > 0
)
SELECT
    m.stock_code,
    COALESCE(l.description, '(missing description)') AS description,
    quantity_sold, gross_sales, completed_orders, known_customers,
    cancelled_quantity, cancellation_value, net_recorded_value
FROM measures m LEFT JOIN latest l USING (stock_code)
ORDER BY gross_sales DESC, stock_code
