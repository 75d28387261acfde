WITH {feed_totals}
SELECT store, amt AS wallet_amt FROM wallet_t
