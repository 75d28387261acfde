WITH {feed_totals}
SELECT feed, map_key, count(*) AS row_count, count(DISTINCT store) AS store_count,
       list_sort(list_distinct(list(store))) AS stores,
       (list(store ORDER BY ordinal))[1] AS first_store,
       count(DISTINCT store) > 1 AS conflict
FROM mapping GROUP BY feed, map_key HAVING count(*) >= 2
