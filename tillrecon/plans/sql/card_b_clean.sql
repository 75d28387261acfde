WITH r AS (
    SELECT src_file, load_date, terminal_number,
           CAST(strptime(tran_date, '%d/%m/%Y') AS DATE) AS tran_day,
           CASE WHEN regexp_full_match(domestic_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(domestic_amt AS DECIMAL(18,2)) END AS domestic,
           CASE WHEN regexp_full_match(intnl_amt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(intnl_amt AS DECIMAL(18,2)) END AS international
    FROM card_b_settlements
)
SELECT *, CAST(COALESCE(domestic, 0) + COALESCE(international, 0) AS DECIMAL(18,2)) AS amount FROM r
