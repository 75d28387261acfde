WITH req AS (
    SELECT feed, path, load_date, header_cells,
           CASE feed
             WHEN 'card_a' THEN ['TID', 'Tran Date', 'Net Amount']
             WHEN 'card_b' THEN ['TERMINAL NUMBER', 'DOMESTIC AMT', 'INTNL AMT']
             WHEN 'finance' THEN ['Supplier ID', 'Invoice Date', 'Invoice Amt']
             WHEN 'wallet' THEN ['original_mid', 'transaction_date', 'amount']
             WHEN 'ledger' THEN ['Ledger', 'Entry type long', 'Source Short Name', 'Balance SUM']
             WHEN 'pos_export' THEN ['Site Name', 'MOP', 'COLLECTION']
             ELSE []::VARCHAR[] END AS required
    FROM landing_files WHERE header_cells IS NOT NULL
), miss AS (
    SELECT feed, path, load_date, list_filter(required, lambda x: NOT list_contains(header_cells, x)) AS missing FROM req
)
SELECT feed, path, load_date, 'error' AS severity, missing, 'File ' || path || ' lacks column(s): ' || array_to_string(missing, ', ') || '.' AS message
FROM miss WHERE len(missing) > 0
