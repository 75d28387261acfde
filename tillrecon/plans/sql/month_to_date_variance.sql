-- range: 2023-12-01 2023-12-31
WITH {feed_totals}
SELECT business_date, store, difference, total_received,
       CAST(SUM(difference) OVER (PARTITION BY store ORDER BY business_date ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS mtd_difference,
       CAST(SUM(total_received) OVER (PARTITION BY store ORDER BY business_date ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS mtd_received
FROM report
