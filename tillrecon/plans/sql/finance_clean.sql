SELECT src_file, load_date, supplier_id, invoice_no,
       CAST(strptime(replace(invoice_date, '''', ''), '%d/%m/%Y') AS DATE) AS invoice_day,
       CAST(NULLIF(trim(invoice_amt), '') AS DECIMAL(18,2)) AS invoice_amt
FROM finance_invoices
