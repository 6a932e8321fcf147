-- Spend so far, and to come by the retention of older cohorts, per customer at 2024-12-09.
WITH clean AS (
    SELECT *, quantity * unit_price AS revenue, CAST(date_trunc('month', invoice_date) AS DATE) AS order_month
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0
),
customers AS (
    SELECT customer_id, MIN(order_month) AS cohort_month, COUNT(DISTINCT order_month) AS active_months,
           CAST((CAST(SUM(revenue) * 10000 AS HUGEINT) + 50) // 100 AS DOUBLE) / 100 AS monetary
    FROM clean GROUP BY customer_id HAVING MIN(order_month) IS NOT NULL
),
aged AS (SELECT *, date_diff('month', cohort_month, DATE '2024-12-01') AS age FROM customers),
periods AS (SELECT UNNEST(range(0, (SELECT MAX(age) + 1 FROM aged))) AS period),
curve AS (
    SELECT period,
           (SELECT COUNT(DISTINCT (c.customer_id, c.order_month)) FROM clean c JOIN aged a USING (customer_id)
            WHERE a.age >= period AND date_diff('month', a.cohort_month, c.order_month) = period)
           / (SELECT COUNT(*) FROM aged WHERE age >= period) AS rate
    FROM periods
),
later AS (
    SELECT age, COALESCE(SUM(rate), 0) AS expected_months
    FROM (SELECT DISTINCT age FROM aged) LEFT JOIN curve ON period > age GROUP BY age
)
SELECT customer_id, cohort_month, monetary, active_months, expected_months,
       monetary / active_months * expected_months AS projected_spend,
       monetary + monetary / active_months * expected_months AS lifetime_value
FROM aged JOIN later USING (age)
