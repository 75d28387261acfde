SELECT site_code, mop_desc, CAST(SUM(base_amt) AS DECIMAL(18,2)) AS total_amt, max(bill_date) AS max_bill_at, count(*) AS tender_rows
FROM pos_tenders
WHERE mop_desc IN ('Credit Card', 'Paytm_EDC_1')
  AND bill_date >= TIMESTAMP '{start} 00:00:00' AND bill_date < CAST(DATE '{end}' + INTERVAL 1 DAY AS TIMESTAMP)
GROUP BY 1, 2
