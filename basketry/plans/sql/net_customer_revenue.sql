-- Revenue per customer less the cancelled units that an earlier sale of the same product and price covers.
WITH moves AS (
    SELECT customer_id, stock_code, unit_price, invoice_date,
           invoice_no NOT LIKE 'C%' AS sale,
           CASE WHEN invoice_date IS NOT NULL THEN 1 WHEN invoice_no NOT LIKE 'C%' THEN 0 ELSE 2 END AS phase,
           quantity AS units
    FROM invoice_lines
    WHERE customer_id IS NOT NULL
      AND ((invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0) OR (invoice_no LIKE 'C%' AND quantity < 0))
),
balances AS (
    SELECT *, SUM(units) OVER (PARTITION BY customer_id, stock_code, unit_price
                               ORDER BY phase, invoice_date, sale DESC RANGE UNBOUNDED PRECEDING) AS balance
    FROM moves
),
items AS (
    SELECT customer_id, stock_code, unit_price,
           SUM(units) FILTER (WHERE sale) AS sold,
           COALESCE(-SUM(units) FILTER (WHERE NOT sale), 0) + LEAST(MIN(balance), 0) AS reversed
    FROM balances GROUP BY ALL
),
totals AS (
    SELECT customer_id, CAST(SUM(sold * unit_price) * 10000 AS HUGEINT) AS gross,
           CAST(SUM(reversed * unit_price) * 10000 AS HUGEINT) AS reversed
    FROM items WHERE sold > 0 GROUP BY customer_id
)
SELECT customer_id,
       CAST((gross + 50) // 100 AS DOUBLE) / 100 AS gross_revenue,
       CAST((reversed + 50) // 100 AS DOUBLE) / 100 AS reversed_revenue,
       CAST((gross - reversed + 50) // 100 AS DOUBLE) / 100 AS net_revenue
FROM totals
