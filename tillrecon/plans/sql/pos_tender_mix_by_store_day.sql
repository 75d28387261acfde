WITH g AS (
    SELECT CAST(t.bill_date AS DATE) AS business_date, s.short_name AS store, t.mop_desc, count(*) AS tender_rows,
           CAST(SUM(t.base_amt) AS DECIMAL(18,2)) AS amount
    FROM pos_tenders t JOIN sites s ON t.site_code = s.site_code
    WHERE s.short_name IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN SUM(COALESCE(amount, 0)) OVER (PARTITION BY business_date, store) <> 0
               THEN CAST(amount AS DOUBLE) / CAST(SUM(COALESCE(amount, 0)) OVER (PARTITION BY business_date, store) AS DOUBLE) END AS share
FROM g
