WITH {feed_totals}
SELECT a.store,
       bool_or(feed = 'pos') AS in_pos, bool_or(feed = 'ledger') AS in_ledger, bool_or(feed = 'card_a') AS in_card_a,
       bool_or(feed = 'card_b') AS in_card_b, bool_or(feed = 'finance') AS in_finance, bool_or(feed = 'wallet') AS in_wallet,
       CAST(count(DISTINCT feed) AS INTEGER) AS feed_count,
       EXISTS (SELECT 1 FROM sites s WHERE s.short_name = a.store) AS in_sites
FROM tagged a GROUP BY a.store
