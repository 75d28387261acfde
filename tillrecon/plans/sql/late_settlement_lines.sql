WITH u AS (
    SELECT 'card_a' AS feed, load_date, CAST(strptime(tran_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) AS txn_day,
           COALESCE(CAST(NULLIF(trim(net_amount), '') AS DECIMAL(18,2)), 0) AS amount
    FROM card_a_settlements
    UNION ALL
    SELECT 'card_b', load_date, CAST(strptime(tran_date, '%d/%m/%Y') AS DATE),
           COALESCE(CASE WHEN regexp_full_match(domestic_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(domestic_amt AS DECIMAL(18,2)) END, 0)
         + COALESCE(CASE WHEN regexp_full_match(intnl_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(intnl_amt AS DECIMAL(18,2)) END, 0)
    FROM card_b_settlements
    UNION ALL
    SELECT 'finance', load_date, CAST(strptime(replace(invoice_date, '''', ''), '%d/%m/%Y') AS DATE),
           COALESCE(CAST(NULLIF(trim(invoice_amt), '') AS DECIMAL(18,2)), 0)
    FROM finance_invoices
    UNION ALL
    SELECT 'wallet', load_date, CAST(strptime(replace(transaction_date, '''', ''), '%d-%m-%Y %H:%M:%S') AS DATE),
           CAST(COALESCE(list_sum(list_transform(regexp_extract_all(COALESCE(replace(amount, '''', ''), ''), '\d+\.\d+'),
                lambda x: CAST(x AS DECIMAL(30,8)))), 0) AS DECIMAL(18,2))
    FROM wallet_payments
)
SELECT feed, load_date, txn_day, count(*) AS line_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM u WHERE txn_day IS NOT NULL AND txn_day <> load_date
GROUP BY 1, 2, 3
