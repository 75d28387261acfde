-- range: 2023-12-01 2023-12-31
WITH {feed_totals},
win AS (
    SELECT short_name AS store, min(opened_on) AS opened_on,
           CASE WHEN count(*) FILTER (WHERE closed_on IS NULL) = 0 THEN max(closed_on) END AS closed_on
    FROM sites WHERE short_name IS NOT NULL GROUP BY 1
)
SELECT r.business_date, r.store, w.opened_on, w.closed_on, r.pos_amt, r.ledger_amt, r.total_received, r.difference,
       CASE WHEN r.business_date < w.opened_on THEN 'before_opening' ELSE 'after_closing' END AS status
FROM report r JOIN win w ON w.store = r.store
WHERE (r.business_date < w.opened_on OR r.business_date > w.closed_on)
  AND (r.pos_amt <> 0 OR r.ledger_amt <> 0 OR r.card_a_amt <> 0 OR r.card_b_amt <> 0
       OR r.finance_amt <> 0 OR r.wallet_amt <> 0)
