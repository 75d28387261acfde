WITH {feed_totals}
SELECT store, amt AS card_a_amt FROM card_a_t
