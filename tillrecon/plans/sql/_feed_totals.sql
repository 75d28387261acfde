-- Per-feed store totals for business dates {start} .. {end}, lines dated by
-- landing folder. Shared by the report queries below; {start} and {end} are
-- filled in by tillrecon.plans.sql.load.
mapping AS (
    SELECT CASE sheet_no WHEN 11 THEN 'card_a' WHEN 4 THEN 'card_b' WHEN 14 THEN 'finance' WHEN 3 THEN 'wallet' END AS feed,
           ordinal, map_key, store,
           row_number() OVER (PARTITION BY sheet_no, map_key ORDER BY ordinal) = 1 AS is_first
    FROM master_map WHERE sheet_no IN (11, 4, 14, 3)
),
days AS (
    SELECT CAST(d AS DATE) AS business_date
    FROM unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)) AS g(d)
),
bad_days AS (
    SELECT DISTINCT load_date AS business_date FROM landing_files
    WHERE NOT (
            (feed = 'card_a' AND suffix(file_name, '.csv'))
         OR (feed = 'card_b' AND suffix(file_name, '.xlsb'))
         OR (feed IN ('finance', 'pos_export') AND (suffix(file_name, '.xlsx') OR suffix(file_name, '.xlsb') OR suffix(file_name, '.xls')))
         OR (feed IN ('wallet', 'ledger') AND suffix(file_name, '.csv'))
         OR (feed = 'master' AND suffix(file_name, '.xlsb')))
       OR (header_cells IS NOT NULL AND len(list_filter(
            CASE feed
              WHEN 'card_a' THEN ['TID', 'Tran Date', 'Net Amount']
              WHEN 'card_b' THEN ['TERMINAL NUMBER', 'DOMESTIC AMT', 'INTNL AMT']
              WHEN 'finance' THEN ['Supplier ID', 'Invoice Date', 'Invoice Amt']
              WHEN 'wallet' THEN ['original_mid', 'transaction_date', 'amount']
              WHEN 'ledger' THEN ['Ledger', 'Entry type long', 'Source Short Name', 'Balance SUM']
              WHEN 'pos_export' THEN ['Site Name', 'MOP', 'COLLECTION']
              ELSE []::VARCHAR[] END,
            lambda x: NOT list_contains(header_cells, x))) > 0)
),
pos_t AS (
    SELECT CAST(t.bill_date AS DATE) AS business_date, s.short_name AS store,
           CAST(COALESCE(SUM(t.base_amt), 0) AS DECIMAL(18,2)) AS amt
    FROM pos_tenders t JOIN sites s ON t.site_code = s.site_code
    WHERE t.mop_desc IN ('Credit Card', 'Paytm_EDC_1')
      AND t.bill_date >= CAST(DATE '{start}' AS TIMESTAMP)
      AND t.bill_date < CAST(DATE '{end}' + INTERVAL 1 DAY AS TIMESTAMP)
      AND s.short_name IS NOT NULL
    GROUP BY 1, 2
),
ledger_t AS (
    SELECT load_date AS business_date, source_short_name AS store,
           CAST(COALESCE(SUM(CAST(NULLIF(trim(balance_sum), '') AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS amt
    FROM ledger_entries
    WHERE load_date BETWEEN DATE '{start}' AND DATE '{end}'
      AND ledger = 'Credit Card Receivable' AND entry_type_long = 'POS Journal'
      AND source_short_name IS NOT NULL
    GROUP BY 1, 2
),
card_a_rows AS (
    SELECT load_date, replace(tid, '''', '') AS tid,
           CAST(strptime(tran_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) AS tran_day,
           COALESCE(CAST(NULLIF(trim(net_amount), '') AS DECIMAL(18,2)), 0) AS amount
    FROM card_a_settlements WHERE load_date BETWEEN DATE '{start}' AND DATE '{end}'
),
card_a_t AS (
    SELECT r.load_date AS business_date, m.store, CAST(SUM(r.amount) AS DECIMAL(18,2)) AS amt
    FROM card_a_rows r JOIN mapping m
      ON m.feed = 'card_a' AND m.is_first AND r.tid IS NOT DISTINCT FROM m.map_key
    WHERE r.tran_day = r.load_date AND m.store IS NOT NULL
    GROUP BY 1, 2
),
card_b_keys AS (
    SELECT load_date AS business_date, terminal_number AS key,
           SUM(COALESCE(CASE WHEN regexp_full_match(domestic_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                             THEN CAST(domestic_amt AS DECIMAL(18,2)) END, 0)
             + COALESCE(CASE WHEN regexp_full_match(intnl_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                             THEN CAST(intnl_amt AS DECIMAL(18,2)) END, 0)) AS amt
    FROM card_b_settlements WHERE load_date BETWEEN DATE '{start}' AND DATE '{end}'
    GROUP BY 1, 2
),
card_b_t AS (
    SELECT d.business_date, m.store, CAST(SUM(COALESCE(k.amt, 0)) AS DECIMAL(18,2)) AS amt
    FROM mapping m CROSS JOIN days d
    LEFT JOIN card_b_keys k ON k.business_date = d.business_date AND k.key IS NOT DISTINCT FROM m.map_key
    WHERE m.feed = 'card_b' AND m.store IS NOT NULL AND m.store <> '0x2a'
    GROUP BY 1, 2
),
finance_rows AS (
    SELECT load_date, supplier_id,
           CAST(strptime(replace(invoice_date, '''', ''), '%d/%m/%Y') AS DATE) AS invoice_day,
           CAST(NULLIF(trim(invoice_amt), '') AS DECIMAL(18,2)) AS amount
    FROM finance_invoices WHERE load_date BETWEEN DATE '{start}' AND DATE '{end}'
),
finance_t AS (
    SELECT r.load_date AS business_date, m.store, CAST(COALESCE(SUM(r.amount), 0) AS DECIMAL(18,2)) AS amt
    FROM finance_rows r JOIN mapping m ON m.feed = 'finance' AND r.supplier_id = m.map_key
    WHERE r.invoice_day = r.load_date AND m.store IS NOT NULL
    GROUP BY 1, 2
),
wallet_rows AS (
    SELECT load_date, replace(original_mid, '''', '') AS mid,
           CAST(strptime(replace(transaction_date, '''', ''), '%d-%m-%Y %H:%M:%S') AS DATE) AS txn_day,
           CAST(COALESCE(list_sum(list_transform(
               regexp_extract_all(COALESCE(replace(amount, '''', ''), ''), '\d+\.\d+'),
               lambda x: CAST(x AS DECIMAL(30,8)))), 0) AS DECIMAL(18,2)) AS amount
    FROM wallet_payments WHERE load_date BETWEEN DATE '{start}' AND DATE '{end}'
),
wallet_t AS (
    SELECT r.load_date AS business_date, m.store, CAST(SUM(r.amount) AS DECIMAL(18,2)) AS amt
    FROM wallet_rows r JOIN mapping m
      ON m.feed = 'wallet' AND m.is_first AND r.mid IS NOT DISTINCT FROM m.map_key
    WHERE r.txn_day = r.load_date AND m.store IS NOT NULL
    GROUP BY 1, 2
),
tagged AS (
    SELECT business_date, store, 'pos' AS feed, amt FROM pos_t
    UNION ALL SELECT business_date, store, 'ledger', amt FROM ledger_t
    UNION ALL SELECT business_date, store, 'card_a', amt FROM card_a_t
    UNION ALL SELECT business_date, store, 'card_b', amt FROM card_b_t
    UNION ALL SELECT business_date, store, 'finance', amt FROM finance_t
    UNION ALL SELECT business_date, store, 'wallet', amt FROM wallet_t
),
aligned AS (
    SELECT business_date, store,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'pos'), 0) AS DECIMAL(18,2)) AS pos_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'ledger'), 0) AS DECIMAL(18,2)) AS ledger_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'card_a'), 0) AS DECIMAL(18,2)) AS card_a_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'card_b'), 0) AS DECIMAL(18,2)) AS card_b_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'finance'), 0) AS DECIMAL(18,2)) AS finance_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'wallet'), 0) AS DECIMAL(18,2)) AS wallet_amt,
           bool_or(feed = 'pos') AS has_pos,
           bool_or(feed = 'ledger') AS has_ledger
    FROM tagged GROUP BY 1, 2
),
report AS (
    SELECT a.business_date, a.store, pos_amt, ledger_amt, card_a_amt, card_b_amt, finance_amt, wallet_amt,
           CAST(card_a_amt + card_b_amt + finance_amt + wallet_amt AS DECIMAL(18,2)) AS total_received,
           CAST(CASE WHEN has_pos AND has_ledger
                     THEN pos_amt + ledger_amt - (card_a_amt + card_b_amt + finance_amt + wallet_amt)
                     ELSE 0 END AS DECIMAL(18,2)) AS difference,
           CAST(pos_amt + ledger_amt - (card_a_amt + card_b_amt + finance_amt + wallet_amt) AS DECIMAL(18,2)) AS open_difference,
           has_pos, has_ledger
    FROM aligned a
    WHERE a.business_date NOT IN (SELECT business_date FROM bad_days)
)
