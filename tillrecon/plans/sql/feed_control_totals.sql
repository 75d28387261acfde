WITH {feed_totals},
kept AS (
    SELECT 'pos' AS feed, COALESCE(base_amt, 0) AS amount FROM pos_tenders
    WHERE mop_desc IN ('Credit Card', 'Paytm_EDC_1')
      AND bill_date >= TIMESTAMP '{start} 00:00:00' AND bill_date < CAST(DATE '{end}' + INTERVAL 1 DAY AS TIMESTAMP)
    UNION ALL
    SELECT 'ledger', COALESCE(CAST(NULLIF(trim(balance_sum), '') AS DECIMAL(18,2)), 0) FROM ledger_entries
    WHERE load_date = DATE '{start}' AND ledger = 'Credit Card Receivable' AND entry_type_long = 'POS Journal'
    UNION ALL
    SELECT 'card_a', amount FROM card_a_rows WHERE tran_day = load_date
    UNION ALL
    SELECT 'card_b', amt FROM card_b_keys
    UNION ALL
    SELECT 'finance', COALESCE(amount, 0) FROM finance_rows WHERE invoice_day = load_date
    UNION ALL
    SELECT 'wallet', amount FROM wallet_rows WHERE txn_day = load_date
), inputs AS (
    SELECT feed, SUM(amount) AS input_amt FROM kept GROUP BY 1
), mapped AS (
    SELECT feed, SUM(amt) AS mapped_amt FROM tagged GROUP BY 1
), feeds AS (
    SELECT unnest(['pos', 'ledger', 'card_a', 'card_b', 'finance', 'wallet']) AS feed
)
SELECT f.feed, CAST(COALESCE(i.input_amt, 0) AS DECIMAL(18,2)) AS input_amt,
       CAST(COALESCE(m.mapped_amt, 0) AS DECIMAL(18,2)) AS mapped_amt,
       CAST(COALESCE(i.input_amt, 0) - COALESCE(m.mapped_amt, 0) AS DECIMAL(18,2)) AS gap
FROM feeds f LEFT JOIN inputs i USING (feed) LEFT JOIN mapped m USING (feed)
