WITH l AS (
    SELECT load_date, replace(status, '''', '') AS status,
           CAST(COALESCE(list_sum(list_transform(
               regexp_extract_all(COALESCE(replace(amount, '''', ''), ''), '\d+\.\d+'),
               lambda x: CAST(x AS DECIMAL(30,8)))), 0) AS DECIMAL(18,2)) AS amount_ref,
           CASE WHEN regexp_full_match(replace(replace(amount, '''', ''), ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN CAST(replace(replace(amount, '''', ''), ',', '') AS DECIMAL(18,2)) END AS amount_signed
    FROM wallet_payments
)
SELECT load_date, status, count(*) AS lines,
       CAST(SUM(amount_ref) AS DECIMAL(18,2)) AS amount_ref,
       CAST(SUM(amount_signed) AS DECIMAL(18,2)) AS amount_signed
FROM l
WHERE status IS DISTINCT FROM 'SUCCESS'
GROUP BY load_date, status
