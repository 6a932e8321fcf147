-- Valid sales lines of invoice_lines with their exact revenue.
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CAST(quantity * unit_price AS DECIMAL(38,4)) AS revenue
FROM invoice_lines
WHERE customer_id IS NOT NULL AND invoice_no NOT LIKE 'C%' AND quantity > 0 AND unit_price > 0
