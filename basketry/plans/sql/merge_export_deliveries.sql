-- Normalised lines of each export file's newest delivery only.
WITH prepared AS (
    SELECT *,
           regexp_replace(CASE WHEN Quantity IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', '#N/A', 'n/a', 'None') THEN NULL ELSE Quantity END, '^\s+|\s+$', '', 'g') AS qty_text,
           regexp_replace(CASE WHEN UnitPrice IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', '#N/A', 'n/a', 'None') THEN NULL ELSE UnitPrice END, '^\s+|\s+$', '', 'g') AS price_text,
           CASE WHEN InvoiceDate IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', '#N/A', 'n/a', 'None') THEN NULL ELSE InvoiceDate END AS dt_text
    FROM invoice_lines_raw
),
normalised AS (
    SELECT source_file, loaded_at, line_no,
           CASE WHEN InvoiceNo IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', '#N/A', 'n/a', 'None') THEN NULL ELSE InvoiceNo END AS invoice_no,
           CASE WHEN StockCode IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', '#N/A', 'n/a', 'None') THEN NULL ELSE StockCode END AS stock_code,
           CASE WHEN Description IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', '#N/A', 'n/a', 'None') THEN NULL ELSE Description END AS description,
           CASE WHEN regexp_matches(qty_text, '^([+-]?)([0-9]+)(\.0*)?$')
                THEN TRY_CAST(regexp_extract(qty_text, '^([+-]?)([0-9]+)(\.0*)?$', 1) || regexp_extract(qty_text, '^([+-]?)([0-9]+)(\.0*)?$', 2) AS BIGINT) END
               AS quantity,
           COALESCE(CASE WHEN regexp_matches(dt_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$') AND TRY_CAST(regexp_extract(dt_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(regexp_extract(dt_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INTEGER) >= 1 AND TRY_CAST(regexp_extract(dt_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INTEGER) < 24 AND TRY_CAST(regexp_extract(dt_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INTEGER) < 60 AND 0 < 60 AND TRY_CAST(regexp_extract(dt_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INTEGER) <= day(last_day(make_date(TRY_CAST(regexp_extract(dt_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INTEGER), TRY_CAST(regexp_extract(dt_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INTEGER), 1))) THEN make_timestamp(TRY_CAST(regexp_extract(dt_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INTEGER), TRY_CAST(regexp_extract(dt_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INTEGER), TRY_CAST(regexp_extract(dt_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INTEGER), TRY_CAST(regexp_extract(dt_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INTEGER), TRY_CAST(regexp_extract(dt_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INTEGER), 0) END,
                    CASE WHEN regexp_matches(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$') AND TRY_CAST(regexp_extract(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 2) AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(regexp_extract(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 3) AS INTEGER) >= 1 AND TRY_CAST(regexp_extract(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 4) AS INTEGER) < 24 AND TRY_CAST(regexp_extract(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 5) AS INTEGER) < 60 AND TRY_CAST(regexp_extract(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 6) AS INTEGER) < 60 AND TRY_CAST(regexp_extract(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 3) AS INTEGER) <= day(last_day(make_date(TRY_CAST(regexp_extract(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 1) AS INTEGER), TRY_CAST(regexp_extract(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 2) AS INTEGER), 1))) THEN make_timestamp(TRY_CAST(regexp_extract(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 1) AS INTEGER), TRY_CAST(regexp_extract(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 2) AS INTEGER), TRY_CAST(regexp_extract(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 3) AS INTEGER), TRY_CAST(regexp_extract(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 4) AS INTEGER), TRY_CAST(regexp_extract(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 5) AS INTEGER), TRY_CAST(regexp_extract(dt_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$', 6) AS INTEGER)) END) AS invoice_date,
           CASE WHEN regexp_matches(price_text, '^[+-]?([0-9]+(\.[0-9]{0,4}0*)?|\.[0-9]{1,4}0*)$') THEN TRY_CAST(price_text AS DECIMAL(18,4)) END AS unit_price,
           regexp_replace(CASE WHEN CustomerID IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', '#N/A', 'n/a', 'None') THEN NULL ELSE CustomerID END, '^\s+|\s+$', '', 'g') AS customer_id,
           CASE WHEN Country IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', '#N/A', 'n/a', 'None') THEN NULL ELSE Country END AS country,
           Quantity AS raw_quantity, InvoiceDate AS raw_date, UnitPrice AS raw_price
    FROM prepared
),
newest AS (SELECT source_file, MAX(loaded_at) AS loaded_at FROM normalised GROUP BY source_file)
SELECT n.source_file, n.loaded_at, n.line_no, n.invoice_no, n.stock_code, n.description, n.quantity, n.invoice_date, n.unit_price, n.customer_id, n.country
FROM normalised n JOIN newest w ON n.source_file = w.source_file AND n.loaded_at = w.loaded_at
