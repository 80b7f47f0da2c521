-- Every description text seen per stock code.
WITH texts AS (
    SELECT stock_code, description,
           MIN(invoice_timestamp) AS first_seen,
           MAX(invoice_timestamp) AS last_seen,
           COUNT(*) AS line_count
    FROM invoice_lines
    WHERE description IS NOT NULL
    GROUP BY stock_code, description
), latest AS (
    SELECT stock_code, MAX(description) AS latest_text
    FROM (
        SELECT stock_code, description, last_seen,
               MAX(last_seen) OVER (PARTITION BY stock_code) AS latest_ts
        FROM texts
    )
    WHERE last_seen = latest_ts
    GROUP BY stock_code
)
SELECT t.stock_code, t.description, first_seen, last_seen, line_count,
       t.description = l.latest_text AS is_latest
FROM texts t JOIN latest l USING (stock_code)
