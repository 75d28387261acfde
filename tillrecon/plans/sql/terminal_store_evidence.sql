WITH {feed_totals},
pairs AS (
    SELECT DISTINCT * FROM (
        SELECT 'card_a' AS feed, 'Credit Card' AS tender, replace(tid, '''', '') AS id,
               CAST(strptime(tran_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) AS day,
               CAST(NULLIF(trim(net_amount), '') AS DECIMAL(18,2)) AS amount FROM card_a_settlements
        UNION ALL
        SELECT 'card_b', 'Credit Card', terminal_number, CAST(strptime(tran_date, '%d/%m/%Y') AS DATE),
               COALESCE(TRY_CAST(CASE WHEN trim(domestic_amt) = domestic_amt THEN domestic_amt END AS DECIMAL(18,2)), 0)
             + COALESCE(TRY_CAST(CASE WHEN trim(intnl_amt) = intnl_amt THEN intnl_amt END AS DECIMAL(18,2)), 0) FROM card_b_settlements
        UNION ALL
        SELECT 'wallet', 'Paytm_EDC_1', replace(original_mid, '''', ''),
               CAST(strptime(replace(transaction_date, '''', ''), '%d-%m-%Y %H:%M:%S') AS DATE),
               TRY_CAST(replace(replace(amount, '''', ''), ',', '') AS DECIMAL(18,2)) FROM wallet_payments)
    WHERE id IS NOT NULL AND day IS NOT NULL AND amount <> 0
),
tills AS (
    SELECT DISTINCT mop_desc AS tender, short_name AS store, CAST(bill_date AS DATE) AS day, base_amt AS amount
    FROM pos_tenders JOIN sites USING (site_code) WHERE short_name IS NOT NULL
),
hits AS (SELECT feed, id, store, COUNT(*) AS n FROM pairs JOIN tills USING (tender, day, amount) GROUP BY ALL),
best AS (SELECT feed, id, store, n, row_number() OVER (PARTITION BY feed, id ORDER BY n DESC, store) AS place FROM hits)
SELECT p.feed, p.id, p.pairs, b.store AS likely_store, COALESCE(b.n, 0) AS likely_hits, m.store AS mapped_store, COALESCE(h.n, 0) AS mapped_hits
FROM (SELECT feed, id, COUNT(*) AS pairs FROM pairs GROUP BY ALL) p
LEFT JOIN best b ON b.feed = p.feed AND b.id = p.id AND b.place = 1
LEFT JOIN mapping m ON m.feed = p.feed AND m.map_key = p.id AND m.is_first
LEFT JOIN hits h ON h.feed = p.feed AND h.id = p.id AND h.store = m.store
