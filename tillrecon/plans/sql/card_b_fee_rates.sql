WITH l AS (
    SELECT load_date, merchant_id,
           COALESCE(CASE WHEN regexp_full_match(domestic_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(domestic_amt AS DECIMAL(18,2)) END, 0)
           + COALESCE(CASE WHEN regexp_full_match(intnl_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(intnl_amt AS DECIMAL(18,2)) END, 0) AS sales,
           CASE WHEN regexp_full_match(mdr_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(mdr_amt AS DECIMAL(18,2)) END AS mdr,
           mdr_amt
    FROM card_b_settlements
)
SELECT load_date, merchant_id, count(*) AS lines,
       CAST(SUM(sales) AS DECIMAL(18,2)) AS sales,
       CAST(COALESCE(SUM(mdr), 0) AS DECIMAL(18,2)) AS mdr,
       CASE WHEN SUM(sales) <> 0 THEN CAST(CAST(COALESCE(SUM(mdr), 0) AS DECIMAL(18,2)) AS DOUBLE) / CAST(CAST(SUM(sales) AS DECIMAL(18,2)) AS DOUBLE) END AS mdr_rate,
       count(*) FILTER (WHERE mdr_amt IS NOT NULL AND mdr IS NULL) AS unread_mdr_lines
FROM l
GROUP BY load_date, merchant_id
