-- The five products bought by most of the customers who bought each product.
WITH bought AS (
    SELECT DISTINCT customer_id, stock_code FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0
      AND regexp_matches(stock_code, '^[0-9]')
),
buyers AS (SELECT stock_code, COUNT(*) AS n FROM bought GROUP BY stock_code),
pairs AS (
    SELECT a.stock_code, b.stock_code AS partner_code, COUNT(*) AS customers
    FROM bought a JOIN bought b USING (customer_id) WHERE a.stock_code <> b.stock_code GROUP BY ALL
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY customers DESC, partner_code) AS rank FROM pairs
)
SELECT stock_code, rank, partner_code, customers, customers / n AS share
FROM ranked JOIN buyers USING (stock_code) WHERE rank <= 5
