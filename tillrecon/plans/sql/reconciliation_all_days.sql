-- range: 2023-12-01 2023-12-31
WITH {feed_totals}
SELECT business_date, store, pos_amt, ledger_amt, card_a_amt, card_b_amt, finance_amt, wallet_amt, total_received, difference
FROM report
