-- Customers, churned customers and churn percentage per acquisition month.
WITH clean AS (
    SELECT *, quantity * unit_price AS revenue
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0
),
agg AS (
    SELECT customer_id,
           MIN(invoice_date) AS first_purchase_date,
           MAX(invoice_date) AS last_purchase_date,
           COUNT(DISTINCT invoice_no) AS frequency,
           CAST(SUM(revenue) * 10000 AS HUGEINT) AS rev_units,
           COUNT(*) AS line_count,
           COUNT(DISTINCT stock_code) AS unique_products,
           COUNT(DISTINCT country) AS countries_count
    FROM clean GROUP BY customer_id
),
profile AS (
SELECT customer_id,
       CAST(date_trunc('month', first_purchase_date) AS DATE) AS cohort_month,
       first_purchase_date,
       last_purchase_date,
       CAST(date_diff('day', CAST(last_purchase_date AS DATE), DATE '2024-12-09') AS BIGINT) AS recency_days,
       CAST(frequency AS BIGINT) AS frequency,
       CAST((2 * rev_units + 100) // 200 AS DOUBLE) / 100 AS monetary,
       CAST((2 * rev_units + 100 * line_count) // (200 * line_count) AS DOUBLE) / 100 AS avg_order_value,
       CAST(unique_products AS BIGINT) AS unique_products,
       CAST(countries_count AS BIGINT) AS countries_count,
       CAST(date_diff('day', CAST(first_purchase_date AS DATE), DATE '2024-12-09') AS BIGINT) AS customer_age_days,
       COALESCE(date_diff('day', CAST(last_purchase_date AS DATE), DATE '2024-12-09') > 90, FALSE) AS is_churned
FROM agg
)
SELECT cohort_month, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(*) FILTER (WHERE is_churned) AS BIGINT) AS churned,
       CAST((2 * COUNT(*) FILTER (WHERE is_churned) * 10000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS churn_pct
FROM profile WHERE cohort_month IS NOT NULL GROUP BY cohort_month
