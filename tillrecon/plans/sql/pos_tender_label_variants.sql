SELECT mop_desc,
       CASE lower(regexp_replace(mop_desc, '^\s+|\s+$', '', 'g')) WHEN 'credit card' THEN 'Credit Card' ELSE 'Paytm_EDC_1' END AS intended,
       count(*) AS tender_rows, CAST(SUM(base_amt) AS DECIMAL(18,2)) AS amount
FROM pos_tenders
WHERE mop_desc NOT IN ('Credit Card', 'Paytm_EDC_1')
  AND lower(regexp_replace(mop_desc, '^\s+|\s+$', '', 'g')) IN ('credit card', 'paytm_edc_1')
GROUP BY 1, 2
