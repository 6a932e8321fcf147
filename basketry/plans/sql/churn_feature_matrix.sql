-- The seven model features as doubles with NULL as 0, and a 0/1 label.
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
),
tiles AS (
    SELECT *,
           NTILE(4) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id ASC) AS r_score,
           NTILE(4) OVER (ORDER BY frequency ASC, customer_id ASC) AS f_score,
           NTILE(4) OVER (ORDER BY monetary ASC, customer_id ASC) AS m_score
    FROM profile
),
scores AS (
    SELECT *,
           CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell,
           CAST(4 * r_score + 3 * f_score + 3 * m_score AS DOUBLE) / 10 AS rfm_score
    FROM tiles
),
segments AS (
    SELECT customer_id, recency_days, frequency, monetary,
           CAST(r_score AS BIGINT) AS r_score, CAST(f_score AS BIGINT) AS f_score, CAST(m_score AS BIGINT) AS m_score,
           rfm_score, cohort_month, first_purchase_date, last_purchase_date, avg_order_value, unique_products,
           customer_age_days, is_churned,
           CASE
               WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'High Value'
               WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
               WHEN r_score <= 2 AND f_score >= 3 THEN 'At-Risk'
               WHEN r_score = 1 THEN 'Lapsed'
               WHEN r_score >= 3 AND f_score <= 2 THEN 'Promising'
               WHEN frequency <= 2 THEN 'New'
               ELSE 'Needs Attention'
           END AS segment
    FROM scores
),
features AS (
SELECT customer_id, recency_days, frequency, monetary, avg_order_value, unique_products, customer_age_days,
       r_score, f_score, m_score, rfm_score, is_churned AS label
FROM segments WHERE customer_age_days > 0
),
matrix AS (
SELECT customer_id, COALESCE(CAST(frequency AS DOUBLE), 0) AS frequency, COALESCE(CAST(monetary AS DOUBLE), 0) AS monetary, COALESCE(CAST(avg_order_value AS DOUBLE), 0) AS avg_order_value, COALESCE(CAST(unique_products AS DOUBLE), 0) AS unique_products, COALESCE(CAST(customer_age_days AS DOUBLE), 0) AS customer_age_days, COALESCE(CAST(f_score AS DOUBLE), 0) AS f_score, COALESCE(CAST(m_score AS DOUBLE), 0) AS m_score, CAST(label AS BIGINT) AS label FROM features
)
SELECT * FROM matrix
