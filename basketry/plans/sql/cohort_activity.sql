-- Distinct (customer, invoice, month) of clean lines with the customer's cohort month and period.
WITH clean AS (
    SELECT * FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0
),
cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', MIN(invoice_date)) AS DATE) AS cohort_month
    FROM clean GROUP BY customer_id
),
months AS (
    SELECT DISTINCT customer_id, invoice_no, CAST(date_trunc('month', invoice_date) AS DATE) AS order_month
    FROM clean
)
SELECT m.customer_id, c.cohort_month, m.order_month,
       CAST(12 * (year(m.order_month) - year(c.cohort_month)) + (month(m.order_month) - month(c.cohort_month)) AS BIGINT)
           AS period_number
FROM months m JOIN cohorts c ON m.customer_id = c.customer_id
