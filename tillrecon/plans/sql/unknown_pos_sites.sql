SELECT site_code, count(*) AS tender_rows, CAST(SUM(base_amt) AS DECIMAL(18,2)) AS amount,
       min(bill_date) AS first_bill_at, max(bill_date) AS last_bill_at
FROM pos_tenders WHERE site_code NOT IN (SELECT site_code FROM sites)
GROUP BY 1
