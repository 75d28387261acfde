WITH p AS (
    SELECT NULLIF(upper(regexp_replace(payout_ref, '^\s+|\s+$', '', 'g')), '') AS ref, list_sort(list_distinct(list(feed))) AS feeds,
           MIN(payout_date) AS payout_date, COUNT(*) AS lines, COALESCE(SUM(paid_amt), 0) AS advised
    FROM payout_lines GROUP BY 1
),
b AS (
    SELECT NULLIF(upper(regexp_replace(bank_ref, '^\s+|\s+$', '', 'g')), '') AS ref,
           SUM(COALESCE(credit_amt, 0)) - SUM(COALESCE(debit_amt, 0)) AS banked
    FROM bank_entries GROUP BY 1
),
j AS (
    SELECT COALESCE(p.ref, b.ref) AS payout_ref, COALESCE(feeds, []) AS feeds, payout_date, COALESCE(lines, 0) AS lines,
           CAST(COALESCE(advised, 0) AS DECIMAL(18,2)) AS advised_amt, CAST(COALESCE(banked, 0) AS DECIMAL(18,2)) AS banked_amt,
           advised IS NULL AS no_lines, banked IS NULL AS no_entries
    FROM p FULL JOIN b ON p.ref IS NOT DISTINCT FROM b.ref
)
SELECT payout_ref, feeds, payout_date, lines, advised_amt, banked_amt, CAST(advised_amt - banked_amt AS DECIMAL(18,2)) AS gap,
       CASE WHEN payout_ref IS NULL THEN 'unreferenced' WHEN no_entries THEN 'not_banked' WHEN no_lines THEN 'not_advised'
            WHEN advised_amt = banked_amt THEN 'matched' ELSE 'differs' END AS status
FROM j
