-- Exact distinct active customers per month of clean dated lines.
WITH clean AS (
    SELECT *, quantity * unit_price AS revenue
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0
)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS activity_month, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1
