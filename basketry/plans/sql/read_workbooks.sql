-- First-sheet rows of every workbook, cells mapped to the eight raw columns by the header row.
WITH header AS (SELECT workbook, cells FROM sheet_rows WHERE sheet_index = 0 AND row_index = 0)
SELECT r.workbook, r.row_index,
       list_extract(r.cells, list_position(h.cells, 'InvoiceNo')) AS InvoiceNo,
       list_extract(r.cells, list_position(h.cells, 'StockCode')) AS StockCode,
       list_extract(r.cells, list_position(h.cells, 'Description')) AS Description,
       list_extract(r.cells, list_position(h.cells, 'Quantity')) AS Quantity,
       list_extract(r.cells, list_position(h.cells, 'InvoiceDate')) AS InvoiceDate,
       list_extract(r.cells, list_position(h.cells, 'UnitPrice')) AS UnitPrice,
       list_extract(r.cells, list_position(h.cells, 'CustomerID')) AS CustomerID,
       list_extract(r.cells, list_position(h.cells, 'Country')) AS Country
FROM sheet_rows r JOIN header h ON r.workbook = h.workbook
WHERE r.sheet_index = 0 AND r.row_index >= 1
