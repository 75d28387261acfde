SELECT ledger, entry_type_long, count(*) AS line_count,
       CAST(SUM(CAST(NULLIF(trim(balance_sum), '') AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount,
       COALESCE(ledger = 'Credit Card Receivable' AND entry_type_long = 'POS Journal', false) AS counted
FROM ledger_entries
WHERE load_date = DATE '{start}'
  AND NOT COALESCE((entry_type_long IS NULL AND source_short_name IS NULL AND voucher_no IS NULL AND voucher_date IS NULL
                    AND narration IS NULL AND balance_sum IS NULL) OR {ledger_header}, false)
GROUP BY 1, 2
