WITH {feed_totals}
SELECT store, difference, CASE WHEN difference < 0 THEN 'over_received' ELSE 'under_received' END AS direction
FROM report WHERE difference <> 0
