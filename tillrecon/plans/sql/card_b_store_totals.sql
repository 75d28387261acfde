WITH {feed_totals}
SELECT store, amt AS card_b_amt FROM card_b_t
