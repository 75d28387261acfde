SELECT feed, path, load_date, 'error' AS severity, 'File ' || file_name || ' of feed ' || COALESCE(feed, '?') || ' must end with one of: ' ||
       CASE feed WHEN 'card_a' THEN '.csv' WHEN 'card_b' THEN '.xlsb'
                 WHEN 'finance' THEN '.xlsx, .xlsb, .xls' WHEN 'wallet' THEN '.csv' WHEN 'ledger' THEN '.csv'
                 WHEN 'pos_export' THEN '.xlsx, .xlsb, .xls' WHEN 'master' THEN '.xlsb'
                 ELSE 'no endings (unknown feed)' END || '.' AS message
FROM landing_files
WHERE NOT COALESCE(
        (feed = 'card_a' AND suffix(file_name, '.csv'))
     OR (feed = 'card_b' AND suffix(file_name, '.xlsb'))
     OR (feed IN ('finance', 'pos_export') AND (suffix(file_name, '.xlsx') OR suffix(file_name, '.xlsb') OR suffix(file_name, '.xls')))
     OR (feed IN ('wallet', 'ledger') AND suffix(file_name, '.csv'))
     OR (feed = 'master' AND suffix(file_name, '.xlsb')), false)
