WITH {feed_totals},
signed AS (
    SELECT load_date, replace(original_mid, '''', '') AS mid,
           CAST(strptime(replace(transaction_date, '''', ''), '%d-%m-%Y %H:%M:%S') AS DATE) AS txn_day,
           COALESCE(CASE WHEN regexp_full_match(replace(replace(amount, '''', ''), ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                         THEN CAST(replace(replace(amount, '''', ''), ',', '') AS DECIMAL(18,2)) END, 0) AS amount
    FROM wallet_payments WHERE load_date = DATE '{start}'
)
SELECT m.store, CAST(SUM(r.amount) AS DECIMAL(18,2)) AS wallet_amt
FROM signed r JOIN mapping m ON m.feed = 'wallet' AND m.is_first AND r.mid IS NOT DISTINCT FROM m.map_key
WHERE r.txn_day = r.load_date AND m.store IS NOT NULL
GROUP BY 1
