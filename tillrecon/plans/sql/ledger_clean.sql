SELECT src_file, load_date, ledger, entry_type_long, source_short_name,
       CAST(NULLIF(trim(balance_sum), '') AS DECIMAL(18,2)) AS balance_sum,
       COALESCE(ledger = 'Credit Card Receivable' AND entry_type_long = 'POS Journal', false) AS counted
FROM ledger_entries
WHERE NOT COALESCE(
        (entry_type_long IS NULL AND source_short_name IS NULL AND voucher_no IS NULL AND voucher_date IS NULL
         AND narration IS NULL AND balance_sum IS NULL)
     OR {ledger_header}, false)
