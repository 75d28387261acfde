WITH texts AS (
    SELECT 'card_a' AS feed, rrn AS line_ref, payable_amount AS a, NULL AS b, NULL AS c
    FROM (SELECT DISTINCT * EXCLUDE (src_file, load_date) FROM card_a_settlements)
    UNION ALL SELECT 'card_b', terminal_number || '-' || approval_code, domestic_amt, intnl_amt, mdr_amt
    FROM (SELECT DISTINCT * EXCLUDE (src_file, load_date) FROM card_b_settlements)
    UNION ALL SELECT 'finance', invoice_no, invoice_amt, NULL, NULL
    FROM (SELECT DISTINCT * EXCLUDE (src_file, load_date) FROM finance_invoices)
    UNION ALL SELECT 'wallet', replace(txn_id, '''', ''), amount, NULL, NULL
    FROM (SELECT DISTINCT * EXCLUDE (src_file, load_date) FROM wallet_payments)
),
due AS (
    SELECT feed, line_ref, COUNT(*) AS lines,
           SUM(COALESCE(TRY_CAST(trim(replace(replace(a, '''', ''), ',', '')) AS DECIMAL(18,2)), 0)
             + COALESCE(TRY_CAST(trim(replace(replace(b, '''', ''), ',', '')) AS DECIMAL(18,2)), 0)
             - COALESCE(TRY_CAST(trim(replace(replace(c, '''', ''), ',', '')) AS DECIMAL(18,2)), 0)) AS due
    FROM texts GROUP BY 1, 2
),
paid AS (
    SELECT feed, line_ref, SUM(COALESCE(paid_amt, 0)) AS paid, MAX(payout_date) AS last_payout_date FROM payout_lines GROUP BY 1, 2
)
SELECT COALESCE(d.feed, p.feed) AS feed, COALESCE(d.line_ref, p.line_ref) AS line_ref, COALESCE(lines, 0) AS lines,
       CAST(COALESCE(due, 0) AS DECIMAL(18,2)) AS due_amt, CAST(COALESCE(paid, 0) AS DECIMAL(18,2)) AS paid_amt,
       CAST(COALESCE(due, 0) - COALESCE(paid, 0) AS DECIMAL(18,2)) AS open_amt, last_payout_date
FROM due d FULL JOIN paid p ON d.feed = p.feed AND d.line_ref IS NOT DISTINCT FROM p.line_ref
WHERE COALESCE(due, 0) <> COALESCE(paid, 0)
