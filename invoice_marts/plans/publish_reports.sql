-- Manifest of a publication: rows per report.
SELECT CAST(report_position AS INTEGER) AS report_position, report_name,
       CAST(row_count AS BIGINT) AS row_count
FROM (WITH lines AS (
    SELECT *,
        CAST(invoice_timestamp AS DATE) AS transaction_date,
        CAST(DATE_TRUNC('month', CAST(invoice_timestamp AS DATE)) AS DATE) AS transaction_month,
        CASE WHEN is_cancelled THEN 'cancellation'
             WHEN quantity > 0 AND unit_price > 0 THEN 'sale'
             ELSE 'other_adjustment' END AS row_class
    FROM invoice_lines
), orders AS (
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
)
SELECT * FROM (VALUES
    (1, 'kpi_summary', 1),
    (2, 'monthly_sales', (SELECT COUNT(DISTINCT transaction_month) FROM lines)),
    (3, 'product_performance',
        (SELECT COUNT(DISTINCT stock_code) FROM lines WHERE row_class IN ('sale', 'cancellation'))),
    (4, 'country_performance', (SELECT COUNT(DISTINCT country) FROM lines)),
    (5, 'customer_monthly', (SELECT COUNT(DISTINCT order_month) FROM numbered)),
    (6, 'data_quality_summary', 1)
) AS t(report_position, report_name, row_count))
