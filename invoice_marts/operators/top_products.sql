-- The ten stock codes with the highest gross sales.
WITH lines AS (
    SELECT *,
        CAST(invoice_timestamp AS DATE) AS transaction_date,
        CAST(DATE_TRUNC('month', CAST(invoice_timestamp AS DATE)) AS DATE) AS transaction_month,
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
    SELECT stock_code, CAST(COALESCE(SUM(line_amount) FILTER (WHERE row_class = 'sale'), 0) AS DECIMAL(38, 3)) AS gross_sales
    FROM lines
    GROUP BY stock_code
    HAVING COUNT(*) FILTER (WHERE row_class IN ('sale', 'cancellation')) > 0
)
SELECT
    CAST(ROW_NUMBER() OVER (ORDER BY gross_sales DESC, m.stock_code) AS INTEGER) AS product_rank,
    m.stock_code,
    COALESCE(l.description, '(missing description)') AS description,
    gross_sales
FROM measures m LEFT JOIN latest l USING (stock_code)
ORDER BY gross_sales DESC, m.stock_code
LIMIT 10
