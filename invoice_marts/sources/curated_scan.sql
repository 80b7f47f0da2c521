-- Every stored curated line, unchanged.
SELECT * FROM invoice_lines
