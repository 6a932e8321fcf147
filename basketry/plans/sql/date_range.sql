-- First and last invoice timestamp over lines with a customer.
SELECT MIN(invoice_date) AS first_invoice_date, MAX(invoice_date) AS last_invoice_date
FROM invoice_lines WHERE customer_id IS NOT NULL
