-- Holiday campaign: per-customer orders and revenue before and after, dates meaning midnight.
WITH clean AS (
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
SELECT customer_id, pre_orders, pre_revenue, pre_avg_order, post_orders, post_revenue, post_avg_order, order_uplift, revenue_uplift, campaign_response FROM uplift
