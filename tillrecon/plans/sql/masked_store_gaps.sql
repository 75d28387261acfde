WITH {feed_totals}
SELECT store,
       CASE WHEN NOT has_pos AND NOT has_ledger THEN 'both' WHEN NOT has_pos THEN 'pos' ELSE 'ledger' END AS missing,
       CAST(pos_amt + ledger_amt AS DECIMAL(18,2)) AS books_amt,
       total_received,
       open_difference AS hidden_gap
FROM report
WHERE NOT (has_pos AND has_ledger) AND open_difference <> 0
