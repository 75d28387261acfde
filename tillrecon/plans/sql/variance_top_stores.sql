WITH {feed_totals}
SELECT CAST(row_number() OVER (ORDER BY abs(difference) DESC, store) AS INTEGER) AS rank, store, difference,
       CAST(abs(difference) AS DECIMAL(18,2)) AS abs_difference
FROM report WHERE difference <> 0
ORDER BY abs(difference) DESC, store LIMIT 10
