-- range: 2023-12-01 2023-12-31
WITH {feed_totals},
g AS (
    SELECT store, count(*) AS days,
           covar_pop(CAST(pos_amt + ledger_amt AS DOUBLE), CAST(total_received AS DOUBLE)) AS cxy,
           var_pop(CAST(pos_amt + ledger_amt AS DOUBLE)) AS vx,
           avg(CAST(pos_amt + ledger_amt AS DOUBLE)) AS mx, avg(CAST(total_received AS DOUBLE)) AS my,
           corr(CAST(pos_amt + ledger_amt AS DOUBLE), CAST(total_received AS DOUBLE)) AS r,
           min(pos_amt + ledger_amt) = max(pos_amt + ledger_amt) AS x_flat,
           min(total_received) = max(total_received) AS y_flat
    FROM report GROUP BY store HAVING count(*) >= 3
), f AS (
    SELECT *, CASE WHEN NOT x_flat THEN cxy / vx END AS slope FROM g
)
SELECT store, CAST(days AS INTEGER) AS days, slope, CASE WHEN slope IS NOT NULL THEN my - slope * mx END AS intercept,
       CASE WHEN slope IS NOT NULL AND NOT y_flat THEN r * r END AS r2
FROM f
