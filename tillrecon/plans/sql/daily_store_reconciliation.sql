WITH {feed_totals}
SELECT store, pos_amt, ledger_amt, card_a_amt, card_b_amt, finance_amt, wallet_amt, total_received, difference
FROM report
