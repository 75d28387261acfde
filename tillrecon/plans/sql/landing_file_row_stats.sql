WITH a AS (SELECT src_file, count(*) AS c FROM card_a_settlements
           GROUP BY src_file, load_date, mid, tid, tran_date, card_no, card_type, approval_code, rrn, gross_amount, mdr, gst, net_amount, payable_amount),
b AS (SELECT src_file, count(*) AS c FROM card_b_settlements
      GROUP BY src_file, load_date, merchant_id, terminal_number, tran_date, settle_date, card_number, approval_code, domestic_amt, intnl_amt, mdr_amt),
f AS (SELECT src_file, count(*) AS c FROM finance_invoices
      GROUP BY src_file, load_date, supplier_id, invoice_no, invoice_date, loan_ref, product, tenure, invoice_amt),
w AS (SELECT src_file, count(*) AS c FROM wallet_payments
      GROUP BY src_file, load_date, original_mid, txn_id, transaction_date, amount, status, pay_mode, device_sn, remarks),
l AS (SELECT src_file, count(*) AS c FROM ledger_entries
      WHERE NOT COALESCE((entry_type_long IS NULL AND source_short_name IS NULL AND voucher_no IS NULL AND voucher_date IS NULL
                          AND narration IS NULL AND balance_sum IS NULL) OR {ledger_header}, false)
      GROUP BY src_file, load_date, ledger, entry_type_long, source_short_name, voucher_no, voucher_date, narration, balance_sum),
p AS (SELECT src_file, count(*) AS c FROM pos_collections
      WHERE NOT COALESCE(site_name = 'Grand Total' AND mop IS NULL, false)
      GROUP BY src_file, load_date, site_name, till, mop, collection, bills),
u AS (
    SELECT 'card_a' AS feed, * FROM a UNION ALL SELECT 'card_b', * FROM b UNION ALL SELECT 'finance', * FROM f
    UNION ALL SELECT 'wallet', * FROM w UNION ALL SELECT 'ledger', * FROM l UNION ALL SELECT 'pos_export', * FROM p
), s AS (
    SELECT feed, src_file, SUM(c) AS data_rows, count(*) AS distinct_rows FROM u GROUP BY 1, 2
)
SELECT lf.path, lf.feed, lf.load_date, CAST(COALESCE(s.data_rows, 0) AS BIGINT) AS data_rows,
       CAST(COALESCE(s.distinct_rows, 0) AS BIGINT) AS distinct_rows
FROM landing_files lf LEFT JOIN s ON s.feed = lf.feed AND s.src_file = lf.path
