SELECT site_code, CAST(bill_date AS DATE) AS bill_day, count(*) AS late_rows,
       CAST(SUM(base_amt) AS DECIMAL(18,2)) AS late_amt,
       CAST(max(date_diff('day', CAST(bill_date AS DATE), CAST(posted_at AS DATE))) AS INTEGER) AS max_delay_days
FROM pos_tenders
WHERE CAST(posted_at AS DATE) > CAST(bill_date AS DATE)
GROUP BY 1, 2
