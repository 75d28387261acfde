SELECT src_file, load_date, replace(tid, '''', '') AS tid,
       strptime(tran_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS tran_at,
       CAST(strptime(tran_date, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS DATE) AS tran_day,
       CAST(NULLIF(trim(net_amount), '') AS DECIMAL(18,2)) AS net_amount
FROM card_a_settlements
