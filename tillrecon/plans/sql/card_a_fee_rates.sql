WITH l AS (
    SELECT load_date, card_type,
           CAST(NULLIF(trim(gross_amount), '') AS DECIMAL(18,2)) AS g,
           CAST(NULLIF(trim(mdr), '') AS DECIMAL(18,2)) AS m,
           CAST(NULLIF(trim(gst), '') AS DECIMAL(18,2)) AS t,
           CAST(NULLIF(trim(net_amount), '') AS DECIMAL(18,2)) AS n,
           CAST(NULLIF(trim(payable_amount), '') AS DECIMAL(18,2)) AS p
    FROM card_a_settlements
)
SELECT load_date, card_type, count(*) AS lines,
       CAST(SUM(g) AS DECIMAL(18,2)) AS gross_amount,
       CAST(SUM(m) AS DECIMAL(18,2)) AS mdr,
       CAST(SUM(t) AS DECIMAL(18,2)) AS gst,
       CAST(SUM(p) AS DECIMAL(18,2)) AS payable_amount,
       CASE WHEN SUM(g) <> 0 THEN CAST(SUM(m) AS DOUBLE) / CAST(SUM(g) AS DOUBLE) END AS mdr_rate,
       count(*) FILTER (WHERE p - (n - m - t) <> 0) AS payable_gap_lines,
       CAST(COALESCE(SUM(p - (n - m - t)) FILTER (WHERE p - (n - m - t) <> 0), 0) AS DECIMAL(18,2)) AS payable_gap_amt
FROM l
GROUP BY load_date, card_type
