-- range: 2023-12-01 2023-12-31
WITH {feed_totals},
s AS (
    SELECT business_date, 'card_a' AS feed, card_a_amt AS amount FROM report
    UNION ALL SELECT business_date, 'card_b', card_b_amt FROM report
    UNION ALL SELECT business_date, 'finance', finance_amt FROM report
    UNION ALL SELECT business_date, 'wallet', wallet_amt FROM report
)
SELECT business_date, feed, grouping(business_date) = 1 AS all_dates, grouping(feed) = 1 AS all_feeds,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM s GROUP BY CUBE (business_date, feed)
