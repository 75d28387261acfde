SELECT src_file, load_date, replace(original_mid, '''', '') AS original_mid,
       strptime(replace(transaction_date, '''', ''), '%d-%m-%Y %H:%M:%S') AS transaction_at,
       CAST(COALESCE(list_sum(list_transform(
           regexp_extract_all(COALESCE(replace(amount, '''', ''), ''), '\d+\.\d+'),
           lambda x: CAST(x AS DECIMAL(30,8)))), 0) AS DECIMAL(18,2)) AS amount_ref,
       CASE WHEN regexp_full_match(replace(replace(amount, '''', ''), ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN CAST(replace(replace(amount, '''', ''), ',', '') AS DECIMAL(18,2)) END AS amount_signed,
       replace(status, '''', '') AS status
FROM wallet_payments
