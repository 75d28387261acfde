WITH {feed_totals}
SELECT store, CAST(card_a_amt AS DOUBLE) / CAST(total_received AS DOUBLE) AS card_a_share,
       CAST(card_b_amt AS DOUBLE) / CAST(total_received AS DOUBLE) AS card_b_share,
       CAST(finance_amt AS DOUBLE) / CAST(total_received AS DOUBLE) AS finance_share,
       CAST(wallet_amt AS DOUBLE) / CAST(total_received AS DOUBLE) AS wallet_share
FROM report WHERE total_received <> 0
