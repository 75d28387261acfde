SELECT src_file, load_date, site_name, CAST(NULLIF(trim(till), '') AS INTEGER) AS till, mop,
       CAST(NULLIF(trim(collection), '') AS DECIMAL(18,2)) AS collection,
       CAST(NULLIF(trim(bills), '') AS INTEGER) AS bills
FROM pos_collections
WHERE NOT COALESCE(site_name = 'Grand Total' AND mop IS NULL, false)
