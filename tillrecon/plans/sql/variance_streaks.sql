-- range: 2023-12-01 2023-12-31
WITH {feed_totals},
v AS (SELECT store, business_date FROM report WHERE difference <> 0),
isl AS (SELECT store, business_date,
               business_date - CAST(row_number() OVER (PARTITION BY store ORDER BY business_date) AS INTEGER) AS grp FROM v),
runs AS (SELECT store, grp, count(*) AS run_len, min(business_date) AS run_start, max(business_date) AS run_end FROM isl GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store ORDER BY run_len DESC, run_start) AS rn,
                  SUM(run_len) OVER (PARTITION BY store) AS variance_days FROM runs)
SELECT store, CAST(run_len AS INTEGER) AS longest_run, run_start, run_end, CAST(variance_days AS INTEGER) AS variance_days
FROM ranked WHERE rn = 1
