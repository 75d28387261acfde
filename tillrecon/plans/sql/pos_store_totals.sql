SELECT s.short_name AS store, CAST(COALESCE(SUM(t.base_amt), 0) AS DECIMAL(18,2)) AS pos_amt, max(t.bill_date) AS last_bill_at
FROM pos_tenders t JOIN sites s ON t.site_code = s.site_code
WHERE t.mop_desc IN ('Credit Card', 'Paytm_EDC_1')
  AND t.bill_date >= TIMESTAMP '{start} 00:00:00' AND t.bill_date < CAST(DATE '{end}' + INTERVAL 1 DAY AS TIMESTAMP)
  AND s.short_name IS NOT NULL
GROUP BY 1
