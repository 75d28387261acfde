WITH refs AS (
    SELECT NULLIF(upper(regexp_replace(ref, '^\s+|\s+$', '', 'g')), '') AS ref, feed, day, advised, banked, id FROM (
        SELECT payout_ref AS ref, feed, payout_date AS day, COALESCE(paid_amt, 0) AS advised, 0 AS banked, payout_line_id AS id FROM payout_lines
        UNION ALL SELECT bank_ref, NULL, value_date, 0, COALESCE(credit_amt, 0) - COALESCE(debit_amt, 0), entry_id FROM bank_entries)
),
opened AS (
    SELECT ref, SUM(advised) - SUM(banked) AS gap, list(feed) FILTER (feed IS NOT NULL) AS feeds, MIN(day) FILTER (feed IS NOT NULL) AS payout_date
    FROM refs WHERE ref IS NOT NULL GROUP BY ref HAVING SUM(advised) <> SUM(banked)
),
ways AS (
    SELECT o.ref, CASE WHEN i.feed IS NULL THEN 'bank' ELSE 'payout_line' END AS source, i.id
    FROM opened o JOIN refs i ON i.ref IS NULL AND i.banked - i.advised = o.gap
    WHERE o.feeds IS NULL OR (i.feed IS NULL AND i.day >= o.payout_date) OR (list_contains(o.feeds, i.feed) AND i.day = o.payout_date)
),
counted AS (SELECT *, COUNT(*) OVER (PARTITION BY ref) AS ways, COUNT(*) OVER (PARTITION BY source, id) AS closes FROM ways)
SELECT o.ref AS payout_ref, CAST(o.gap AS DECIMAL(18,2)) AS gap, COUNT(c.id) AS candidates,
       MAX(CASE WHEN ways = 1 AND closes = 1 THEN source END) AS source, MAX(CASE WHEN ways = 1 AND closes = 1 THEN id END) AS item_id
FROM opened o LEFT JOIN counted c ON c.ref = o.ref GROUP BY 1, 2
