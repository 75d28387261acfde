SELECT site_name AS store, CAST(COALESCE(SUM(CAST(NULLIF(trim(collection), '') AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS pos_amt
FROM pos_collections
WHERE load_date = DATE '{start}' AND mop IN ('Credit Card', 'Paytm_EDC_1') AND site_name IS NOT NULL
GROUP BY 1
