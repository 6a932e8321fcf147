-- Staged lines per data-quality status with their share (1 dp, half up).
WITH counts AS (
    SELECT CASE WHEN customer_id IS NULL THEN 'null_customer_id'
                WHEN invoice_no LIKE 'C%' THEN 'cancellation'
                WHEN quantity <= 0 THEN 'non_positive_qty'
                WHEN unit_price <= 0 THEN 'non_positive_price'
                ELSE 'clean' END AS status, COUNT(*) AS n
    FROM invoice_lines GROUP BY 1
),
total AS (SELECT SUM(n) AS t FROM counts)
SELECT status, CAST(n AS BIGINT) AS n, CAST((2 * n * 1000 + t) // (2 * t) AS DOUBLE) / 10 AS pct
FROM counts, total
