-- Monthly trading figures from clean dated lines.
WITH clean AS (
    SELECT *, quantity * unit_price AS revenue
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0
),
dated AS (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS m FROM clean WHERE invoice_date IS NOT NULL),
firsts AS (SELECT customer_id, MIN(m) AS m FROM dated GROUP BY customer_id),
newc AS (SELECT m, COUNT(*) AS n FROM firsts GROUP BY m),
monthly AS (
    SELECT m, CAST(SUM(revenue) * 10000 AS HUGEINT) AS units, COUNT(DISTINCT invoice_no) AS invoices,
           COUNT(DISTINCT customer_id) AS active_customers, COUNT(*) AS lines
    FROM dated GROUP BY m
)
SELECT monthly.m AS activity_month, CAST((2 * units + 100) // 200 AS DOUBLE) / 100 AS revenue,
       CAST(invoices AS BIGINT) AS invoices, CAST(active_customers AS BIGINT) AS active_customers,
       CAST(COALESCE(newc.n, 0) AS BIGINT) AS new_customers, CAST(lines AS BIGINT) AS lines
FROM monthly LEFT JOIN newc ON monthly.m = newc.m
