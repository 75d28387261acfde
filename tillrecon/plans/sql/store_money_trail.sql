WITH texts AS (
    SELECT 'card_a' AS feed, 11 AS sheet, rrn AS line_ref, replace(tid, '''', '') AS id, payable_amount AS a, NULL AS b, NULL AS c,
           CAST(strptime(tran_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) AS txn_day
    FROM (SELECT DISTINCT * EXCLUDE (src_file, load_date) FROM card_a_settlements)
    UNION ALL SELECT 'card_b', 4, terminal_number || '-' || approval_code, terminal_number, domestic_amt, intnl_amt, mdr_amt,
           CAST(strptime(tran_date, '%d/%m/%Y') AS DATE)
    FROM (SELECT DISTINCT * EXCLUDE (src_file, load_date) FROM card_b_settlements)
    UNION ALL SELECT 'finance', 14, invoice_no, supplier_id, invoice_amt, NULL, NULL, CAST(strptime(replace(invoice_date, '''', ''), '%d/%m/%Y') AS DATE)
    FROM (SELECT DISTINCT * EXCLUDE (src_file, load_date) FROM finance_invoices)
    UNION ALL SELECT 'wallet', 3, replace(txn_id, '''', ''), replace(original_mid, '''', ''), amount, NULL, NULL,
           CAST(strptime(replace(transaction_date, '''', ''), '%d-%m-%Y %H:%M:%S') AS DATE)
    FROM (SELECT DISTINCT * EXCLUDE (src_file, load_date) FROM wallet_payments)
),
stores AS (SELECT sheet_no, map_key, arg_min({'name': store}, ordinal).name AS store FROM master_map WHERE map_key IS NOT NULL GROUP BY ALL),
due AS (
    SELECT feed, line_ref, txn_day, CASE WHEN feed <> 'card_b' OR store <> '0x2a' THEN store END AS store,
           COALESCE(TRY_CAST(trim(replace(replace(a, '''', ''), ',', '')) AS DECIMAL(18,2)), 0)
         + COALESCE(TRY_CAST(trim(replace(replace(b, '''', ''), ',', '')) AS DECIMAL(18,2)), 0)
         - COALESCE(TRY_CAST(trim(replace(replace(c, '''', ''), ',', '')) AS DECIMAL(18,2)), 0) AS due
    FROM texts LEFT JOIN stores ON sheet_no = sheet AND map_key = id
),
sale AS (
    SELECT feed, line_ref, txn_day, store FROM due WHERE line_ref IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, line_ref ORDER BY txn_day NULLS LAST, store NULLS LAST) = 1
),
paid AS (
    SELECT feed, line_ref, COALESCE(paid_amt, 0) AS paid, NULLIF(upper(regexp_replace(payout_ref, '^\s+|\s+$', '', 'g')), '') AS ref FROM payout_lines
),
banked AS (
    SELECT NULLIF(upper(regexp_replace(bank_ref, '^\s+|\s+$', '', 'g')), '') AS ref, SUM(COALESCE(credit_amt, 0) - COALESCE(debit_amt, 0)) AS banked
    FROM bank_entries GROUP BY 1
),
received AS (SELECT ref FROM (SELECT ref, SUM(paid) AS advised FROM paid GROUP BY 1) JOIN banked USING (ref) WHERE advised <= banked),
money AS (
    SELECT feed, txn_day, store, due, 0 AS paid, 0 AS banked FROM due
    UNION ALL SELECT p.feed, txn_day, store, 0, paid, CASE WHEN r.ref IS NOT NULL THEN paid ELSE 0 END
    FROM paid p LEFT JOIN sale s ON s.feed = p.feed AND s.line_ref = p.line_ref LEFT JOIN received r ON r.ref = p.ref
)
SELECT feed, txn_day, store, CAST(SUM(due) AS DECIMAL(18,2)) AS due_amt, CAST(SUM(paid) AS DECIMAL(18,2)) AS paid_amt,
       CAST(SUM(banked) AS DECIMAL(18,2)) AS banked_amt
FROM money GROUP BY 1, 2, 3
