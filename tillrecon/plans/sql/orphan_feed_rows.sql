WITH u AS (
    SELECT 'card_a' AS feed, src_file FROM card_a_settlements
    UNION ALL SELECT 'card_b', src_file FROM card_b_settlements
    UNION ALL SELECT 'finance', src_file FROM finance_invoices
    UNION ALL SELECT 'wallet', src_file FROM wallet_payments
    UNION ALL SELECT 'ledger', src_file FROM ledger_entries
    UNION ALL SELECT 'pos_export', src_file FROM pos_collections
)
SELECT feed, src_file, count(*) AS line_count FROM u
WHERE src_file NOT IN (SELECT path FROM landing_files)
GROUP BY 1, 2
