SELECT CAST(t.bill_date AS DATE) AS business_date, s.short_name AS store, CAST(hour(t.bill_date) AS INTEGER) AS hour, t.mop_desc,
       count(*) AS tender_rows, CAST(SUM(t.base_amt) AS DECIMAL(18,2)) AS amount
FROM pos_tenders t JOIN sites s ON t.site_code = s.site_code
WHERE s.short_name IS NOT NULL AND t.mop_desc IN ('Credit Card', 'Paytm_EDC_1')
GROUP BY 1, 2, 3, 4
