WITH c AS (
    SELECT load_date,
           CAST(COALESCE(list_sum(list_transform(regexp_extract_all(COALESCE(replace(amount, '''', ''), ''), '\d+\.\d+'),
                lambda x: CAST(x AS DECIMAL(30,8)))), 0) AS DECIMAL(18,2)) AS ref,
           COALESCE(CASE WHEN regexp_full_match(replace(replace(amount, '''', ''), ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                         THEN CAST(replace(replace(amount, '''', ''), ',', '') AS DECIMAL(18,2)) END, 0) AS signed
    FROM wallet_payments
)
SELECT load_date, count(*) AS misread_rows, CAST(SUM(ref) AS DECIMAL(18,2)) AS ref_amt,
       CAST(SUM(signed) AS DECIMAL(18,2)) AS signed_amt, CAST(SUM(ref) - SUM(signed) AS DECIMAL(18,2)) AS delta
FROM c WHERE ref <> signed GROUP BY 1
