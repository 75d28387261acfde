WITH p AS (
    SELECT 'domestic_amt' AS "column", domestic_amt AS value FROM card_b_settlements
    UNION ALL SELECT 'intnl_amt', intnl_amt FROM card_b_settlements
)
SELECT "column", value, count(*) AS line_count,
       CAST(SUM(COALESCE(CASE WHEN regexp_full_match(regexp_replace(replace(value, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                              THEN CAST(regexp_replace(replace(value, ',', ''), '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END, 0)) AS DECIMAL(18,2)) AS recoverable_amt
FROM p
WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
GROUP BY 1, 2
