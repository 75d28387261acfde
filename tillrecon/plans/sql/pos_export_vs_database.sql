WITH db AS (
    SELECT s.short_name AS store, CAST(COALESCE(SUM(t.base_amt), 0) AS DECIMAL(18,2)) AS amt
    FROM pos_tenders t JOIN sites s ON t.site_code = s.site_code
    WHERE t.mop_desc IN ('Credit Card', 'Paytm_EDC_1') AND s.short_name IS NOT NULL
      AND t.bill_date >= TIMESTAMP '{start} 00:00:00' AND t.bill_date < CAST(DATE '{start}' + INTERVAL 1 DAY AS TIMESTAMP)
    GROUP BY 1
), ex AS (
    SELECT site_name AS store, CAST(COALESCE(SUM(CAST(NULLIF(trim(collection), '') AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS amt
    FROM pos_collections
    WHERE load_date = DATE '{start}' AND mop IN ('Credit Card', 'Paytm_EDC_1') AND site_name IS NOT NULL
    GROUP BY 1
)
SELECT COALESCE(db.store, ex.store) AS store, COALESCE(db.amt, 0) AS db_amt, COALESCE(ex.amt, 0) AS export_amt,
       CAST(COALESCE(db.amt, 0) - COALESCE(ex.amt, 0) AS DECIMAL(18,2)) AS gap
FROM db FULL OUTER JOIN ex ON db.store = ex.store
