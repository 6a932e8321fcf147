-- Campaign response per RFM segment: customers, total and mean revenue uplift.
WITH clean0 AS (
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
    FROM clean0 GROUP BY customer_id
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
clean AS (
    SELECT *, quantity * unit_price AS revenue
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0
),
pre AS (
    SELECT customer_id, COUNT(DISTINCT invoice_no) AS orders,
           CAST(SUM(revenue) * 10000 AS HUGEINT) AS units, COUNT(*) AS lines
    FROM clean WHERE invoice_date BETWEEN TIMESTAMP '2024-09-02 00:00:00' AND TIMESTAMP '2024-10-31 00:00:00' GROUP BY customer_id
),
post AS (
    SELECT customer_id, COUNT(DISTINCT invoice_no) AS orders,
           CAST(SUM(revenue) * 10000 AS HUGEINT) AS units, COUNT(*) AS lines
    FROM clean WHERE invoice_date BETWEEN TIMESTAMP '2024-11-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00' GROUP BY customer_id
),
uplift AS (
SELECT COALESCE(pre.customer_id, post.customer_id) AS customer_id,
       CAST(COALESCE(pre.orders, 0) AS BIGINT) AS pre_orders,
       CAST(COALESCE((2 * pre.units + 100) // 200, 0) AS DOUBLE) / 100 AS pre_revenue,
       COALESCE(CAST((2 * pre.units + 100 * pre.lines) // (200 * pre.lines) AS DOUBLE) / 100, 0) AS pre_avg_order,
       CAST(COALESCE(post.orders, 0) AS BIGINT) AS post_orders,
       CAST(COALESCE((2 * post.units + 100) // 200, 0) AS DOUBLE) / 100 AS post_revenue,
       COALESCE(CAST((2 * post.units + 100 * post.lines) // (200 * post.lines) AS DOUBLE) / 100, 0) AS post_avg_order,
       CAST(COALESCE(post.orders, 0) - COALESCE(pre.orders, 0) AS BIGINT) AS order_uplift,
       CAST(COALESCE((2 * post.units + 100) // 200, 0) - COALESCE((2 * pre.units + 100) // 200, 0) AS DOUBLE) / 100
           AS revenue_uplift,
       CASE WHEN pre.lines IS NOT NULL AND post.lines IS NOT NULL THEN 'retained'
            WHEN pre.lines IS NOT NULL THEN 'lapsed_post'
            ELSE 'new_post' END AS campaign_response,
       COALESCE((2 * post.units + 100) // 200, 0) - COALESCE((2 * pre.units + 100) // 200, 0) AS uplift_cents
FROM pre FULL OUTER JOIN post ON pre.customer_id = post.customer_id
)
SELECT s.segment, u.campaign_response, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(SUM(u.uplift_cents) AS DOUBLE) / 100 AS total_revenue_uplift,
       CAST(sign(SUM(u.uplift_cents)) * ((2 * abs(SUM(u.uplift_cents)) + COUNT(*)) // (2 * COUNT(*))) AS DOUBLE) / 100
           AS mean_revenue_uplift
FROM uplift u JOIN segments s ON u.customer_id = s.customer_id
GROUP BY s.segment, u.campaign_response
