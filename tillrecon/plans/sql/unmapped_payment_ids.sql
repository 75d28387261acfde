WITH {feed_totals},
kept AS (
    SELECT 'card_a' AS feed, tid AS id, amount FROM card_a_rows WHERE tran_day = load_date
    UNION ALL
    SELECT 'card_b', terminal_number,
           COALESCE(CASE WHEN regexp_full_match(domestic_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(domestic_amt AS DECIMAL(18,2)) END, 0)
         + COALESCE(CASE WHEN regexp_full_match(intnl_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(intnl_amt AS DECIMAL(18,2)) END, 0)
    FROM card_b_settlements WHERE load_date = DATE '{start}'
    UNION ALL
    SELECT 'finance', supplier_id, COALESCE(amount, 0) FROM finance_rows WHERE invoice_day = load_date
    UNION ALL
    SELECT 'wallet', mid, amount FROM wallet_rows WHERE txn_day = load_date
)
SELECT k.feed, k.id, count(*) AS line_count, CAST(SUM(k.amount) AS DECIMAL(18,2)) AS amount
FROM kept k
WHERE NOT EXISTS (
    SELECT 1 FROM mapping m WHERE m.feed = k.feed
      AND (m.map_key = k.id OR (k.feed <> 'finance' AND m.map_key IS NULL AND k.id IS NULL)))
GROUP BY 1, 2
