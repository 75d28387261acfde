WITH {feed_totals},
card_b_first AS (
    SELECT d.business_date, m.store, CAST(SUM(COALESCE(k.amt, 0)) AS DECIMAL(18,2)) AS amt
    FROM mapping m CROSS JOIN days d
    LEFT JOIN card_b_keys k ON k.business_date = d.business_date AND k.key IS NOT DISTINCT FROM m.map_key
    WHERE m.feed = 'card_b' AND m.is_first AND m.store IS NOT NULL AND m.store <> '0x2a'
    GROUP BY 1, 2
),
finance_first AS (
    SELECT r.load_date AS business_date, m.store, CAST(COALESCE(SUM(r.amount), 0) AS DECIMAL(18,2)) AS amt
    FROM finance_rows r JOIN mapping m ON m.feed = 'finance' AND m.is_first AND r.supplier_id = m.map_key
    WHERE r.invoice_day = r.load_date AND m.store IS NOT NULL
    GROUP BY 1, 2
),
tagged2 AS (
    SELECT * FROM tagged WHERE feed NOT IN ('card_b', 'finance')
    UNION ALL SELECT business_date, store, 'card_b', amt FROM card_b_first
    UNION ALL SELECT business_date, store, 'finance', amt FROM finance_first
),
a2 AS (
    SELECT store,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'pos'), 0) AS DECIMAL(18,2)) AS pos_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'ledger'), 0) AS DECIMAL(18,2)) AS ledger_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'card_a'), 0) AS DECIMAL(18,2)) AS card_a_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'card_b'), 0) AS DECIMAL(18,2)) AS card_b_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'finance'), 0) AS DECIMAL(18,2)) AS finance_amt,
           CAST(COALESCE(SUM(amt) FILTER (WHERE feed = 'wallet'), 0) AS DECIMAL(18,2)) AS wallet_amt,
           bool_or(feed = 'pos') AND bool_or(feed = 'ledger') AS has_books
    FROM tagged2 GROUP BY 1
)
SELECT store, pos_amt, ledger_amt, card_a_amt, card_b_amt, finance_amt, wallet_amt,
       CAST(card_a_amt + card_b_amt + finance_amt + wallet_amt AS DECIMAL(18,2)) AS total_received,
       CAST(CASE WHEN has_books THEN pos_amt + ledger_amt - (card_a_amt + card_b_amt + finance_amt + wallet_amt) ELSE 0 END AS DECIMAL(18,2)) AS difference
FROM a2
