WITH {feed_totals},
seen AS (
    SELECT 'card_a' AS feed, tid AS id FROM card_a_rows WHERE tran_day = load_date
    UNION ALL SELECT 'card_b', terminal_number FROM card_b_settlements WHERE load_date = DATE '{start}'
    UNION ALL SELECT 'finance', supplier_id FROM finance_rows WHERE invoice_day = load_date
    UNION ALL SELECT 'wallet', mid FROM wallet_rows WHERE txn_day = load_date
)
SELECT DISTINCT m.feed, m.map_key, m.store
FROM mapping m
WHERE m.map_key IS NOT NULL
  AND (m.is_first OR m.feed IN ('card_b', 'finance'))
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.feed = m.feed AND s.id = m.map_key)
