WITH {feed_totals}
SELECT store, amt AS finance_amt FROM finance_t
