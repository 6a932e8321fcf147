-- Headline figures: raw and clean lines, clean share, customers, leading country share.
WITH clean AS (
    SELECT *, quantity * unit_price AS revenue
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0
),
raw AS (SELECT COUNT(*) AS raw_lines, COUNT(*) FILTER (WHERE customer_id IS NOT NULL) AS with_customer FROM invoice_lines),
cl AS (SELECT COUNT(*) AS clean_lines, COUNT(DISTINCT customer_id) AS customers FROM clean),
top AS (
    SELECT country, COUNT(*) AS n FROM invoice_lines WHERE customer_id IS NOT NULL
    GROUP BY country ORDER BY n DESC, country ASC LIMIT 1
)
SELECT CAST(raw.raw_lines AS BIGINT) AS raw_lines, CAST(cl.clean_lines AS BIGINT) AS clean_lines,
       CAST((2 * cl.clean_lines * 1000 + raw.raw_lines) // (2 * raw.raw_lines) AS DOUBLE) / 10 AS clean_pct,
       CAST(cl.customers AS BIGINT) AS customers,
       top.country AS top_country,
       CAST((2 * top.n * 1000 + raw.with_customer) // (2 * raw.with_customer) AS DOUBLE) / 10 AS top_country_pct
FROM raw CROSS JOIN cl LEFT JOIN top ON TRUE
