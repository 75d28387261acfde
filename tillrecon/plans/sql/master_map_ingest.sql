WITH {feed_totals}
SELECT feed, ordinal, map_key, store, is_first FROM mapping
