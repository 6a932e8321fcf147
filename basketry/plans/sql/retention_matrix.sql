-- Cohort retention pivoted: one row per cohort, periods 0 to 12 as columns.
WITH clean AS (
    SELECT * FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0
),
cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', MIN(invoice_date)) AS DATE) AS cohort_month
    FROM clean GROUP BY customer_id
),
activity AS (
    SELECT DISTINCT l.customer_id, l.invoice_no, c.cohort_month,
           CAST(12 * (year(date_trunc('month', l.invoice_date)) - year(c.cohort_month))
                + (month(date_trunc('month', l.invoice_date)) - month(c.cohort_month)) AS BIGINT) AS period_number
    FROM clean l JOIN cohorts c ON l.customer_id = c.customer_id
),
sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts
    WHERE cohort_month IS NOT NULL GROUP BY cohort_month
),
active AS (
    SELECT cohort_month, period_number, COUNT(DISTINCT customer_id) AS active_customers
    FROM activity GROUP BY cohort_month, period_number
),
retention AS (
SELECT a.cohort_month,
       strftime(a.cohort_month, '%b %Y') AS cohort_label,
       a.period_number,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active_customers AS BIGINT) AS active_customers,
       CAST((2 * a.active_customers * 10000 + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 100 AS retention_rate
FROM active a JOIN sizes s ON a.cohort_month = s.cohort_month
)
SELECT cohort_month, cohort_label, cohort_size,
       MAX(CASE WHEN period_number = 0 THEN retention_rate END) AS p0,
       MAX(CASE WHEN period_number = 1 THEN retention_rate END) AS p1,
       MAX(CASE WHEN period_number = 2 THEN retention_rate END) AS p2,
       MAX(CASE WHEN period_number = 3 THEN retention_rate END) AS p3,
       MAX(CASE WHEN period_number = 4 THEN retention_rate END) AS p4,
       MAX(CASE WHEN period_number = 5 THEN retention_rate END) AS p5,
       MAX(CASE WHEN period_number = 6 THEN retention_rate END) AS p6,
       MAX(CASE WHEN period_number = 7 THEN retention_rate END) AS p7,
       MAX(CASE WHEN period_number = 8 THEN retention_rate END) AS p8,
       MAX(CASE WHEN period_number = 9 THEN retention_rate END) AS p9,
       MAX(CASE WHEN period_number = 10 THEN retention_rate END) AS p10,
       MAX(CASE WHEN period_number = 11 THEN retention_rate END) AS p11,
       MAX(CASE WHEN period_number = 12 THEN retention_rate END) AS p12
FROM retention GROUP BY cohort_month, cohort_label, cohort_size
