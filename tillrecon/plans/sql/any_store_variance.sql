WITH {feed_totals}
SELECT count(*) FILTER (WHERE difference <> 0) > 0 AS has_variance,
       count(*) FILTER (WHERE difference <> 0) AS variance_stores
FROM report
