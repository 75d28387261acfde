WITH texts AS (
    SELECT short_name AS variant, 'sites' AS source FROM sites
    UNION SELECT store, 'master_map' FROM master_map
    UNION SELECT source_short_name, 'ledger' FROM ledger_entries
    WHERE NOT COALESCE((entry_type_long IS NULL AND source_short_name IS NULL AND voucher_no IS NULL AND voucher_date IS NULL
                        AND narration IS NULL AND balance_sum IS NULL) OR {ledger_header}, false)
    UNION SELECT site_name, 'pos_export' FROM pos_collections WHERE NOT COALESCE(site_name = 'Grand Total', false)
), per_text AS (
    SELECT variant, list_sort(list(DISTINCT source)) AS sources,
           lower(regexp_replace(variant, '^\s+|\s+$', '', 'g')) AS canonical
    FROM texts WHERE variant IS NOT NULL GROUP BY variant
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY canonical) AS variant_count FROM per_text
)
SELECT variant, canonical, sources, variant_count FROM counted WHERE variant_count >= 2
