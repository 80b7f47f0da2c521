-- Every pair of products in a basket is counted; rare pairs are left out at the end.
WITH contents AS (
    SELECT DISTINCT invoice, stock_code
    FROM invoice_lines
    WHERE NOT is_cancelled AND quantity > 0 AND unit_price > 0
),
baskets AS (SELECT count(DISTINCT invoice) AS n FROM contents),
products AS (SELECT stock_code, count(*) AS n FROM contents GROUP BY stock_code),
pairs AS (
    SELECT a.stock_code AS antecedent, b.stock_code AS consequent, count(*) AS baskets_together
    FROM contents a JOIN contents b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code
    GROUP BY ALL
)
SELECT antecedent, consequent, baskets_together,
       baskets_together::DOUBLE / baskets.n AS support,
       baskets_together::DOUBLE / a.n AS confidence,
       (baskets_together::DOUBLE / a.n) / (c.n::DOUBLE / baskets.n) AS lift
FROM pairs
JOIN products a ON a.stock_code = antecedent
JOIN products c ON c.stock_code = consequent
CROSS JOIN baskets
WHERE 100 * baskets_together >= baskets.n
