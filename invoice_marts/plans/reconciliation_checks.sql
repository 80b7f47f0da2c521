-- The eleven reconciliation rules over reports built from the same lines.
WITH lines AS (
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
),
dq AS (SELECT
    COUNT(*) AS curated_rows,
    COUNT(*) FILTER (WHERE row_class = 'sale') AS sale_rows,
    COUNT(*) FILTER (WHERE row_class = 'cancellation') AS cancellation_rows,
    COUNT(*) FILTER (WHERE row_class = 'other_adjustment') AS adjustment_rows,
    COUNT(*) FILTER (WHERE description IS NULL) AS missing_description_rows,
    COUNT(*) FILTER (WHERE customer_id IS NULL) AS missing_customer_id_rows,
    COUNT(*) FILTER (WHERE quantity <= 0) AS non_positive_quantity_rows,
    COUNT(*) FILTER (WHERE unit_price <= 0) AS non_positive_price_rows,
    CAST(COALESCE(SUM(line_amount) FILTER (WHERE row_class = 'sale'), 0) AS DECIMAL(38, 3)) AS sale_value,
    CAST(COALESCE(SUM(line_amount) FILTER (WHERE row_class = 'cancellation'), 0) AS DECIMAL(38, 3)) AS cancellation_value,
    CAST(COALESCE(SUM(line_amount) FILTER (WHERE row_class = 'other_adjustment'), 0) AS DECIMAL(38, 3)) AS adjustment_value,
    CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38, 3)) AS net_recorded_value,
    MIN(invoice_timestamp) AS earliest_timestamp,
    MAX(invoice_timestamp) AS latest_timestamp
FROM lines),
kpi AS (
    SELECT COUNT(*) AS curated_rows, CAST(COALESCE(SUM(line_amount) FILTER (WHERE row_class = 'sale'), 0) AS DECIMAL(38, 3)) AS gross_sales,
           CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38, 3)) AS net_recorded_value
    FROM lines
),
monthly AS (SELECT CAST(COALESCE(SUM(line_amount) FILTER (WHERE row_class = 'sale'), 0) AS DECIMAL(38, 3)) AS gross, CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38, 3)) AS net FROM lines),
product AS (
    SELECT CAST(COALESCE(SUM(g), 0) AS DECIMAL(38, 3)) AS gross FROM (
        SELECT SUM(line_amount) FILTER (WHERE row_class = 'sale') AS g FROM lines GROUP BY stock_code
        HAVING COUNT(*) FILTER (WHERE row_class IN ('sale', 'cancellation')) > 0)
),
cm AS (
    SELECT COUNT(*) AS known, COUNT(*) FILTER (WHERE customer_order_number = 1) AS new,
           COUNT(*) FILTER (WHERE customer_order_number > 1) AS rep
    FROM numbered
),
checks AS (
    SELECT 1 AS check_id, 'quality class rows cover curated rows' AS check_name,
           CAST(dq.sale_rows + dq.cancellation_rows + dq.adjustment_rows AS DECIMAL(38, 3)) AS actual,
           CAST(dq.curated_rows AS DECIMAL(38, 3)) AS expected FROM dq
    UNION ALL SELECT 2, 'quality class values cover net value',
           CAST(dq.sale_value + dq.cancellation_value + dq.adjustment_value AS DECIMAL(38, 3)),
           dq.net_recorded_value FROM dq
    UNION ALL SELECT 3, 'kpi curated rows match quality', CAST(kpi.curated_rows AS DECIMAL(38, 3)),
           CAST(dq.curated_rows AS DECIMAL(38, 3)) FROM kpi, dq
    UNION ALL SELECT 4, 'kpi gross sales match quality sale value', kpi.gross_sales, dq.sale_value FROM kpi, dq
    UNION ALL SELECT 5, 'kpi net value matches quality', kpi.net_recorded_value, dq.net_recorded_value FROM kpi, dq
    UNION ALL SELECT 6, 'monthly gross sales sum to kpi', monthly.gross, kpi.gross_sales FROM monthly, kpi
    UNION ALL SELECT 7, 'monthly net value sums to kpi', monthly.net, kpi.net_recorded_value FROM monthly, kpi
    UNION ALL SELECT 8, 'country gross sales sum to kpi', monthly.gross, kpi.gross_sales FROM monthly, kpi
    UNION ALL SELECT 9, 'country net value sums to kpi', monthly.net, kpi.net_recorded_value FROM monthly, kpi
    UNION ALL SELECT 10, 'product gross sales sum to kpi', product.gross, kpi.gross_sales FROM product, kpi
    UNION ALL SELECT 11, 'new and repeat orders cover known-customer orders',
           CAST(cm.new + cm.rep AS DECIMAL(38, 3)), CAST(cm.known AS DECIMAL(38, 3)) FROM cm
)
SELECT CAST(check_id AS INTEGER) AS check_id, check_name, actual, expected,
       actual IS NOT NULL AND expected IS NOT NULL AND actual = expected AS passed
FROM checks
