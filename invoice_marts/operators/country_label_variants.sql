-- Country texts that differ only by case or surrounding white space.
WITH per_text AS (
    SELECT country, COUNT(*) AS line_count,
           lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS normalized_country
    FROM invoice_lines
    GROUP BY country
), variants AS (
    SELECT *, COUNT(*) OVER (PARTITION BY normalized_country) AS variant_count FROM per_text
)
SELECT normalized_country, country, line_count, variant_count
FROM variants
WHERE variant_count > 1
