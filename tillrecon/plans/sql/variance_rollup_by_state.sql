WITH {feed_totals},
place AS (SELECT short_name, min(state) AS state, min(city) AS city FROM sites WHERE short_name IS NOT NULL GROUP BY 1),
r AS (SELECT p.state, p.city, r.store, r.difference FROM report r LEFT JOIN place p ON p.short_name = r.store)
SELECT CAST(CASE grouping(state, city, store) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       state, city, store, CAST(SUM(difference) AS DECIMAL(18,2)) AS difference_total, count(*) AS stores,
       count(*) FILTER (WHERE difference <> 0) AS variance_stores
FROM r GROUP BY ROLLUP (state, city, store)
