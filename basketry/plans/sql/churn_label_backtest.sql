-- 90-day churn label at 2024-09-09 against purchases in the following 90 days.
WITH clean AS (
    SELECT *, quantity * unit_price AS revenue
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0
),
before AS (
    SELECT customer_id, MAX(invoice_date) AS last_ts FROM clean
    WHERE invoice_date < TIMESTAMP '2024-09-10 00:00:00' GROUP BY customer_id
),
after AS (
    SELECT DISTINCT customer_id FROM clean
    WHERE invoice_date >= TIMESTAMP '2024-09-10 00:00:00' AND invoice_date < TIMESTAMP '2024-12-09 00:00:00'
)
SELECT date_diff('day', CAST(b.last_ts AS DATE), DATE '2024-09-09') > 90 AS is_churned,
       a.customer_id IS NOT NULL AS returned, CAST(COUNT(*) AS BIGINT) AS customers
FROM before b LEFT JOIN after a ON b.customer_id = a.customer_id
GROUP BY 1, 2
