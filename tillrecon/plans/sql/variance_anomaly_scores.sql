-- range: 2023-12-01 2023-12-31
WITH {feed_totals},
m AS (SELECT *, quantile_cont(CAST(difference AS DOUBLE), 0.5) OVER (PARTITION BY store) AS med FROM report),
d AS (SELECT *, quantile_cont(abs(CAST(difference AS DOUBLE) - med), 0.5) OVER (PARTITION BY store) AS mad FROM m),
z AS (SELECT business_date, store, difference,
             CASE WHEN mad <> 0 THEN (CAST(difference AS DOUBLE) - med) / (1.4826 * mad) END AS robust_z FROM d)
SELECT business_date, store, difference, robust_z, COALESCE(abs(robust_z) > 3.5, false) AS is_anomaly FROM z
