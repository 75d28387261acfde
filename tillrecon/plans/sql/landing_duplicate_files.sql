SELECT path, feed, checksum, load_date,
       count(*) OVER (PARTITION BY feed, checksum) AS copies,
       row_number() OVER (PARTITION BY feed, checksum ORDER BY modified_at, path) = 1 AS is_original
FROM landing_files
QUALIFY count(*) OVER (PARTITION BY feed, checksum) >= 2
