-- The five countries with most lines among lines with a customer.
SELECT country, CAST(COUNT(*) AS BIGINT) AS n
FROM invoice_lines WHERE customer_id IS NOT NULL
GROUP BY country ORDER BY n DESC, country ASC LIMIT 5
