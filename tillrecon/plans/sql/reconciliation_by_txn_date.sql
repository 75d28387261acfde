-- range: 2023-12-01 2023-12-31
WITH {feed_totals},
a_txn AS (
    SELECT r.tran_day AS business_date, m.store, CAST(SUM(r.amount) AS DECIMAL(18,2)) AS amt
    FROM (SELECT replace(tid, '''', '') AS tid,
                 CAST(strptime(tran_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) AS tran_day,
                 COALESCE(CAST(NULLIF(trim(net_amount), '') AS DECIMAL(18,2)), 0) AS amount
          FROM card_a_settlements) r
    JOIN mapping m ON m.feed = 'card_a' AND m.is_first AND r.tid IS NOT DISTINCT FROM m.map_key
    WHERE r.tran_day BETWEEN DATE '{start}' AND DATE '{end}' AND m.store IS NOT NULL
    GROUP BY 1, 2
),
b_keys AS (
    SELECT CAST(strptime(tran_date, '%d/%m/%Y') AS DATE) AS business_date, terminal_number AS key,
           SUM(COALESCE(CASE WHEN regexp_full_match(domestic_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                             THEN CAST(domestic_amt AS DECIMAL(18,2)) END, 0)
             + COALESCE(CASE WHEN regexp_full_match(intnl_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                             THEN CAST(intnl_amt AS DECIMAL(18,2)) END, 0)) AS amt
    FROM card_b_settlements GROUP BY 1, 2
),
b_txn AS (
    SELECT d.business_date, m.store, CAST(SUM(COALESCE(k.amt, 0)) AS DECIMAL(18,2)) AS amt
    FROM mapping m CROSS JOIN days d
    LEFT JOIN b_keys k ON k.business_date = d.business_date AND k.key IS NOT DISTINCT FROM m.map_key
    WHERE m.feed = 'card_b' AND m.store IS NOT NULL AND m.store <> '0x2a'
    GROUP BY 1, 2
),
f_txn AS (
    SELECT r.invoice_day AS business_date, m.store, CAST(COALESCE(SUM(r.amount), 0) AS DECIMAL(18,2)) AS amt
    FROM (SELECT supplier_id, CAST(strptime(replace(invoice_date, '''', ''), '%d/%m/%Y') AS DATE) AS invoice_day,
                 CAST(NULLIF(trim(invoice_amt), '') AS DECIMAL(18,2)) AS amount FROM finance_invoices) r
    JOIN mapping m ON m.feed = 'finance' AND r.supplier_id = m.map_key
    WHERE r.invoice_day BETWEEN DATE '{start}' AND DATE '{end}' AND m.store IS NOT NULL
    GROUP BY 1, 2
),
w_txn AS (
    SELECT r.txn_day AS business_date, m.store, CAST(SUM(r.amount) AS DECIMAL(18,2)) AS amt
    FROM (SELECT replace(original_mid, '''', '') AS mid,
                 CAST(strptime(replace(transaction_date, '''', ''), '%d-%m-%Y %H:%M:%S') AS DATE) AS txn_day,
                 CAST(COALESCE(list_sum(list_transform(regexp_extract_all(COALESCE(replace(amount, '''', ''), ''), '\d+\.\d+'),
                      lambda x: CAST(x AS DECIMAL(30,8)))), 0) AS DECIMAL(18,2)) AS amount FROM wallet_payments) r
    JOIN mapping m ON m.feed = 'wallet' AND m.is_first AND r.mid IS NOT DISTINCT FROM m.map_key
    WHERE r.txn_day BETWEEN DATE '{start}' AND DATE '{end}' AND m.store IS NOT NULL
    GROUP BY 1, 2
),
t2 AS (
    SELECT business_date, store, 'pos' AS feed, amt FROM pos_t
    UNION ALL SELECT business_date, store, 'ledger', amt FROM ledger_t
    UNION ALL SELECT business_date, store, 'card_a', amt FROM a_txn
    UNION ALL SELECT business_date, store, 'card_b', amt FROM b_txn
    UNION ALL SELECT business_date, store, 'finance', amt FROM f_txn
    UNION ALL SELECT business_date, store, 'wallet', amt FROM w_txn
),
a2 AS (
    SELECT business_date, store,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'pos'), 0) AS DECIMAL(18,2)) AS pos_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'ledger'), 0) AS DECIMAL(18,2)) AS ledger_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'card_a'), 0) AS DECIMAL(18,2)) AS card_a_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'card_b'), 0) AS DECIMAL(18,2)) AS card_b_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'finance'), 0) AS DECIMAL(18,2)) AS finance_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'wallet'), 0) AS DECIMAL(18,2)) AS wallet_amt,
           bool_or(feed = 'pos') AND bool_or(feed = 'ledger') AS has_books
    FROM t2 GROUP BY 1, 2
)
SELECT business_date, store, pos_amt, ledger_amt, card_a_amt, card_b_amt, finance_amt, wallet_amt,
       CAST(card_a_amt + card_b_amt + finance_amt + wallet_amt AS DECIMAL(18,2)) AS total_received,
       CAST(CASE WHEN has_books THEN pos_amt + ledger_amt - (card_a_amt + card_b_amt + finance_amt + wallet_amt) ELSE 0 END AS DECIMAL(18,2)) AS difference
FROM a2 WHERE business_date NOT IN (SELECT business_date FROM bad_days)
