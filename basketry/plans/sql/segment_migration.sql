-- Segment moves from 2024-06-30 to 2024-12-09.
WITH snaps(as_of) AS (VALUES (DATE '2024-06-30'), (DATE '2024-12-09')),
clean AS (
    SELECT *, quantity * unit_price AS revenue
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0
),
agg AS (
    SELECT s.as_of, l.customer_id,
           MIN(l.invoice_date) AS first_ts, MAX(l.invoice_date) AS last_ts,
           COUNT(DISTINCT l.invoice_no) AS frequency,
           CAST(SUM(l.revenue) * 10000 AS HUGEINT) AS rev_units
    FROM clean l JOIN snaps s ON l.invoice_date < CAST(s.as_of + 1 AS TIMESTAMP)
    GROUP BY s.as_of, l.customer_id
),
profile AS (
    SELECT as_of, customer_id, frequency,
           date_diff('day', CAST(last_ts AS DATE), as_of) AS recency_days,
           CAST((2 * rev_units + 100) // 200 AS DOUBLE) / 100 AS monetary
    FROM agg
),
tiles AS (
    SELECT *,
           NTILE(4) OVER (PARTITION BY as_of ORDER BY recency_days DESC NULLS LAST, customer_id ASC) AS r_score,
           NTILE(4) OVER (PARTITION BY as_of ORDER BY frequency ASC, customer_id ASC) AS f_score,
           NTILE(4) OVER (PARTITION BY as_of ORDER BY monetary ASC, customer_id ASC) AS m_score
    FROM profile
),
segments AS (
    SELECT as_of, customer_id,
           CASE
               WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'High Value'
               WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal'
               WHEN r_score <= 2 AND f_score >= 3 THEN 'At-Risk'
               WHEN r_score = 1 THEN 'Lapsed'
               WHEN r_score >= 3 AND f_score <= 2 THEN 'Promising'
               WHEN frequency <= 2 THEN 'New'
               ELSE 'Needs Attention'
           END AS segment
    FROM tiles
)
SELECT COALESCE(a.segment, '(none)') AS segment_from, b.segment AS segment_to, CAST(COUNT(*) AS BIGINT) AS customers
FROM (SELECT * FROM segments WHERE as_of = DATE '2024-12-09') b
LEFT JOIN (SELECT * FROM segments WHERE as_of = DATE '2024-06-30') a ON a.customer_id = b.customer_id
GROUP BY 1, 2
