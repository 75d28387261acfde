"""Runnable jobs: each takes a Spark session and the folder holding the landed
tables, and returns its result as a DataFrame.

One-day jobs default to business date 2023-12-28 and month jobs to December
2023, the period the landed tables cover; every job takes the dates as
arguments. Jobs that must leave a table or report behind write it under the
shared output folder (see :mod:`tillrecon.session`) and return a scan of what
they wrote.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrecon.operators.relational import filter_business_date
from tillrecon.plans import analytics, approx, audit, bridge, diagnostics, evidence, feeds, matching, payouts, report, restatements
from tillrecon.plans.mapping import feed_mapping, master_map_ingest
from tillrecon.plans.report import REPORT_COLUMNS, REPORT_DDL, Options
from tillrecon.rules import COUNTED_TENDERS
from tillrecon.session import fresh_path, output_path
from tillrecon.sources.landing import refresh
from tillrecon.sources.maintained import maintained, maintained_path
from tillrecon.sources.sinks import read_report_csv, write_report_csv, write_report_csvs, write_table
from tillrecon.sources.tables import Tables
from tillrecon.sources.tills import merge_tenders, replace_sites

DAY = dt.date(2023, 12, 28)
MONTH_START = dt.date(2023, 12, 1)
MONTH_END = dt.date(2023, 12, 31)


def _gated_report(
    spark: SparkSession, tables_dir: str, day: dt.date, opts: Options, control: report.ControlTotals | None = None
) -> DataFrame:
    t = Tables(spark, tables_dir)
    audit.assert_day_passes(t.landing_files, day)
    r = report.reconciliation(t, day, day, opts, skip_failed_days=False, control=control)
    return r.select(*REPORT_COLUMNS)


# ------------------------------------------------------------------ mapping and audits

def master_map_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four mapping sheets as one lasting table that the feed jobs read; made again when the workbook has changed."""
    return maintained(Tables(spark, tables_dir).master_map, master_map_ingest, maintained_path(spark, tables_dir, "master_map"))


def landing_extension_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.landing_extension_audit(Tables(spark, tables_dir).landing_files)


def landing_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.landing_header_audit(Tables(spark, tables_dir).landing_files)


# ------------------------------------------------------------------ clean tables

CLEAN = {
    "card_a": feeds.card_a_clean, "card_b": feeds.card_b_clean, "finance": feeds.finance_clean,
    "wallet": feeds.wallet_clean, "ledger": feeds.ledger_clean, "pos_export": feeds.pos_collection_clean,
}


def clean_lines(spark: SparkSession, tables_dir: str, feed: str, day: dt.date | None = None) -> DataFrame:
    """A feed's typed lines of one landing date, or of all, from its lasting table.

    The table is kept by landing date; dates whose source files have changed are typed again first.
    """
    raw = Tables(spark, tables_dir).feed(feed)
    raw = raw if day is None else filter_business_date(raw, "load_date", day)
    return maintained(raw, CLEAN[feed], maintained_path(spark, tables_dir, feed), F.col("load_date"))


def card_a_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lines(spark, tables_dir, "card_a")


def card_b_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lines(spark, tables_dir, "card_b")


def finance_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lines(spark, tables_dir, "finance")


def wallet_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lines(spark, tables_dir, "wallet")


def ledger_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lines(spark, tables_dir, "ledger")


def pos_collection_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_lines(spark, tables_dir, "pos_export")


# ------------------------------------------------------------------ per-feed store totals

def pos_store_totals(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    totals = feeds.pos_store_totals(feeds.pos_payments(t.pos_tenders, day), t.sites)
    return totals.select("store", "pos_amt", "last_bill_at")


def pos_site_tender_totals(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    totals = feeds.pos_site_tender_totals(feeds.pos_payments(t.pos_tenders, day))
    return totals.select("site_code", "mop_desc", "total_amt", "max_bill_at", "tender_rows")


def ledger_store_totals(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    audit.assert_day_passes(Tables(spark, tables_dir).landing_files, day)
    counted = clean_lines(spark, tables_dir, "ledger", day).where("counted")
    lines = counted.select(F.col("load_date").alias("business_date"), F.col("source_short_name").alias("key"), F.col("balance_sum").alias("amount"))
    return feeds.ledger_store_totals(lines).select("store", "ledger_amt")


def card_a_store_totals(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    audit.assert_day_passes(Tables(spark, tables_dir).landing_files, day)
    m = feed_mapping(master_map_ingest_job(spark, tables_dir), "card_a")
    totals = feeds.card_a_store_totals(feeds.card_a_kept(clean_lines(spark, tables_dir, "card_a", day), day), m)
    return totals.select("store", "card_a_amt")


def card_b_store_totals(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    audit.assert_day_passes(Tables(spark, tables_dir).landing_files, day)
    m = feed_mapping(master_map_ingest_job(spark, tables_dir), "card_b")
    lines = clean_lines(spark, tables_dir, "card_b", day).select(
        F.col("load_date").alias("business_date"), F.col("terminal_number").alias("key"), "amount"
    )
    return feeds.card_b_store_totals(lines, m, day).select("store", "card_b_amt")


def finance_store_totals(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    audit.assert_day_passes(Tables(spark, tables_dir).landing_files, day)
    m = feed_mapping(master_map_ingest_job(spark, tables_dir), "finance")
    totals = feeds.finance_store_totals(feeds.finance_kept(clean_lines(spark, tables_dir, "finance", day), day), m)
    return totals.select("store", "finance_amt")


def wallet_store_totals(spark: SparkSession, tables_dir: str, day: dt.date = DAY, amount: str = "fragments") -> DataFrame:
    audit.assert_day_passes(Tables(spark, tables_dir).landing_files, day)
    m = feed_mapping(master_map_ingest_job(spark, tables_dir), "wallet")
    kept = feeds.wallet_kept(clean_lines(spark, tables_dir, "wallet", day), day, amount=amount)
    return feeds.wallet_store_totals(kept, m).select("store", "wallet_amt")


def wallet_totals_signed_amounts(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    """Wallet totals with each amount read as one signed number."""
    return wallet_store_totals(spark, tables_dir, day, amount="signed")


def pos_collection_store_totals(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    counted = clean_lines(spark, tables_dir, "pos_export", day).where(F.col("mop").isin(list(COUNTED_TENDERS)))
    lines = counted.select(F.col("load_date").alias("business_date"), F.col("site_name").alias("key"), F.col("collection").alias("amount"))
    return feeds.pos_collection_store_totals(lines).select("store", "pos_amt")


# ------------------------------------------------------------------ the daily report

def daily_store_reconciliation(spark: SparkSession, tables_dir: str, day: dt.date = DAY, report_root: str | None = None) -> DataFrame:
    """Reconcile one business date and write the nine-column report as one CSV file.

    Fails before writing anything if a landed file of the date fails its audit.
    The report is written whether or not any store shows a difference. The control totals of the
    same run, added up on the way, are added to the table beside it whose name ends in ``_control_totals``.
    """
    control = report.ControlTotals()
    r = _gated_report(spark, tables_dir, day, Options(), control)
    root = report_root or output_path(spark, "reports", "daily_store_reconciliation")
    written = write_report_csv(r, root, day)
    totals = control.table(spark).withColumns({"business_date": F.lit(day), "written_at": F.current_timestamp()})
    totals.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}_control_totals")
    return read_report_csv(spark, written, REPORT_DDL)


def reconciliation_missing_books_zero(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    return _gated_report(spark, tables_dir, day, Options(missing_books="zero"))


def reconciliation_dedup_mappings(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    return _gated_report(spark, tables_dir, day, Options(dedupe_mappings=True))


def store_variances(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    return report.store_variances(_gated_report(spark, tables_dir, day, Options()))


def any_store_variance(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    from tillrecon.operators.aggregates import any_variance

    return any_variance(_gated_report(spark, tables_dir, day, Options()))


def feed_control_totals(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    audit.assert_day_passes(t.landing_files, day)
    return diagnostics.feed_control_totals(t, day)


# ------------------------------------------------------------------ diagnostics

def unmapped_payment_ids(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    return diagnostics.unmapped_payment_ids(Tables(spark, tables_dir), day)


def idle_mapped_ids(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    return diagnostics.idle_mapped_ids(Tables(spark, tables_dir), day)


def mapping_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.mapping_duplicate_ids(master_map_ingest(Tables(spark, tables_dir).master_map))


def store_name_coverage(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    audit.assert_day_passes(t.landing_files, day)
    return diagnostics.store_name_coverage(t, day)


def store_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.store_name_variants(Tables(spark, tables_dir))


def pos_tender_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.pos_tender_label_variants(Tables(spark, tables_dir).pos_tenders)


def duplicate_settlement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.duplicate_settlement_lines(Tables(spark, tables_dir))


def landing_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.landing_duplicate_files(Tables(spark, tables_dir).landing_files)


def landing_file_row_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.landing_file_row_stats(Tables(spark, tables_dir))


def orphan_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.orphan_feed_rows(Tables(spark, tables_dir))


def card_a_fee_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquirer A fees and effective MDR rate per landing day and card type, with lines paid off the fee rule."""
    return diagnostics.card_a_fee_rates(Tables(spark, tables_dir).card_a_settlements)


def card_b_fee_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquirer B MDR and effective rate against sales per landing day and merchant id."""
    return diagnostics.card_b_fee_rates(Tables(spark, tables_dir).card_b_settlements)


def wallet_refund_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallet lines that are not successful payments, per landing day and status, with both amount readings."""
    return diagnostics.wallet_refund_lines(Tables(spark, tables_dir).wallet_payments)


def wallet_refund_lines_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunded and failed wallet lines that each store's receipts include, per transaction day."""
    t = Tables(spark, tables_dir)
    return diagnostics.wallet_refund_lines_by_store(t.wallet_payments, master_map_ingest(t.master_map))


def card_b_unparsed_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.card_b_unparsed_amounts(Tables(spark, tables_dir).card_b_settlements)


def wallet_amount_misreads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.wallet_amount_misreads(Tables(spark, tables_dir).wallet_payments)


def masked_store_gaps(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    audit.assert_day_passes(t.landing_files, day)
    return diagnostics.masked_store_gaps(t, day)


def late_settlement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.late_settlement_lines(Tables(spark, tables_dir))


def late_pos_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.late_pos_postings(Tables(spark, tables_dir).pos_tenders)


def ledger_entry_breakdown(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    return diagnostics.ledger_entry_breakdown(Tables(spark, tables_dir).ledger_entries, day)


def unknown_pos_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return diagnostics.unknown_pos_sites(t.pos_tenders, t.sites)


def pos_export_vs_database(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    return diagnostics.pos_export_vs_database(Tables(spark, tables_dir), day)


# ------------------------------------------------------------------ one day's report, analysed

def variance_top_stores(spark: SparkSession, tables_dir: str, day: dt.date = DAY, n: int = 10) -> DataFrame:
    return analytics.variance_top_stores(_gated_report(spark, tables_dir, day, Options()), n)


def provider_share_by_store(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    return analytics.provider_share_by_store(_gated_report(spark, tables_dir, day, Options()))


def variance_rollup_by_state(spark: SparkSession, tables_dir: str, day: dt.date = DAY) -> DataFrame:
    r = _gated_report(spark, tables_dir, day, Options())
    return analytics.variance_rollup_by_state(r, Tables(spark, tables_dir).sites)


# ------------------------------------------------------------------ a month of reports

def reconciliation_all_days(
    spark: SparkSession, tables_dir: str, start: dt.date = MONTH_START, end: dt.date = MONTH_END
) -> DataFrame:
    """Every business date's report in one plan; dates whose landed files fail an audit have no rows.

    Those dates and their findings are added to the table ``skipped_dates`` in the output
    folder, with the time of the run.
    """
    skipped = skipped_business_dates(spark, tables_dir, start, end).withColumn("checked_at", F.current_timestamp())
    skipped.write.mode("append").parquet(output_path(spark, "skipped_dates"))
    r = report.reconciliation(Tables(spark, tables_dir), start, end)
    return r.select("business_date", *REPORT_COLUMNS)


def landed_folder_reconciliation(
    spark: SparkSession, landing: str, out: str, tenders: DataFrame, sites: DataFrame, root: str | None = None,
    listing: DataFrame | None = None, start: dt.date = MONTH_START, end: dt.date = MONTH_END,
) -> DataFrame:
    """The daily reports from a folder of raw files and the till database alone.

    Loads what is new in ``landing``, the ``tenders`` posted since the last run and the site
    directory into the tables under ``out``, and reports from these. Audits judge the files of
    ``listing``, where that covers more than the folder. Writes a CSV file for each date under a
    new folder of ``reports``, and the dates left out, with their findings, to ``skipped_dates``.
    """
    refresh(spark, landing, out, root)
    merge_tenders(spark, tenders, out)
    replace_sites(spark, sites, out)
    if listing is not None:
        write_table(listing, fresh_path(spark, "landing", "audited")).write.mode("overwrite").parquet(os.path.join(out, "landing_files.parquet"))
    reports = write_table(reconciliation_all_days(spark, out, start, end), fresh_path(spark, "tables", "landed_reports"))
    write_report_csvs(reports, fresh_path(spark, "reports", "landed"))
    return reports


def skipped_business_dates(
    spark: SparkSession, tables_dir: str, start: dt.date = MONTH_START, end: dt.date = MONTH_END
) -> DataFrame:
    """The dates :func:`reconciliation_all_days` leaves out, with the audit findings behind each."""
    return audit.failed_days(Tables(spark, tables_dir).landing_files, start, end)


def reconciliation_by_txn_date(
    spark: SparkSession, tables_dir: str, start: dt.date = MONTH_START, end: dt.date = MONTH_END
) -> DataFrame:
    r = report.reconciliation(Tables(spark, tables_dir), start, end, Options(basis="txn"))
    return r.select("business_date", *REPORT_COLUMNS)


def variance_bridge(
    spark: SparkSession, tables_dir: str, start: dt.date = MONTH_START, end: dt.date = MONTH_END
) -> DataFrame:
    """How much each known cause contributes to every store-day's difference."""
    t = Tables(spark, tables_dir)
    return bridge.variance_bridge(t, master_map_ingest(t.master_map), start, end)


def open_receivables_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked sales still unpaid at the end of the month, by the day they were booked."""
    return payouts.open_receivables_by_day(reconciliation_by_txn_date(spark, tables_dir))


def _month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconciliation_all_days(spark, tables_dir)


def variance_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.variance_streaks(_month(spark, tables_dir))


def month_to_date_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.month_to_date_variance(_month(spark, tables_dir))


def received_by_feed_day_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.received_by_feed_day_cube(_month(spark, tables_dir))


def variance_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.variance_anomaly_scores(_month(spark, tables_dir))


def store_receipt_ratio_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.store_receipt_ratio_model(_month(spark, tables_dir))


def closed_store_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-days of December 2023 with money outside the store's opening window in the site directory."""
    return analytics.closed_store_activity(_month(spark, tables_dir), Tables(spark, tables_dir).sites)


def variance_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.variance_forecast(_month(spark, tables_dir))


# ------------------------------------------------------------------ payouts

def payout_bank_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advised payouts against the bank statement, per payout reference."""
    t = Tables(spark, tables_dir)
    return payouts.payout_bank_reconciliation(t.payout_lines, t.bank_entries)


def settlement_payout_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement lines never paid, paid short or paid twice, and payouts without a settlement line."""
    return payouts.settlement_payout_gaps(Tables(spark, tables_dir))


def open_payout_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each payout that the bank statement leaves open, the entry or line without a reference that closes it."""
    t = Tables(spark, tables_dir)
    opened = write_table(payouts.open_payouts(payout_bank_reconciliation(spark, tables_dir)), fresh_path(spark, "tables", "open_payouts"))
    return payouts.open_payout_matches(opened, t.payout_lines, t.bank_entries)


def store_money_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's money by sale day: due from the providers, paid out, and received by the bank."""
    t = Tables(spark, tables_dir)
    lines = write_table(payouts.settlement_lines(t), fresh_path(spark, "tables", "settlement_lines"))
    return payouts.store_money_trail(lines, master_map_ingest(t.master_map), t.payout_lines, payout_bank_reconciliation(spark, tables_dir))


def payout_forecast(spark: SparkSession, tables_dir: str, known_until: dt.date = dt.date(2023, 12, 24)) -> DataFrame:
    """What each provider is expected to pay out on each day of the week after ``known_until``."""
    return payouts.payout_forecast(Tables(spark, tables_dir).payout_lines, known_until)


# ------------------------------------------------------------------ till tenders

def pos_tender_mix_by_store_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.pos_tender_mix_by_store_day(t.pos_tenders, t.sites)


def pos_hourly_card_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.pos_hourly_card_sales(t.pos_tenders, t.sites)


def store_tender_mix_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return analytics.store_tender_mix_clusters(t.pos_tenders, t.sites, _month(spark, tables_dir))


def pos_card_line_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    till = matching.card_tenders(t.pos_tenders, t.sites)
    lines = matching.card_lines(t.card_a_settlements, t.card_b_settlements, master_map_ingest(t.master_map))
    return matching.pos_card_line_matching(*[write_table(df, fresh_path(spark, "tables", "card_matching")) for df in (till, lines)])


def terminal_store_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store each terminal's payments point to, beside the one the mapping names."""
    t = Tables(spark, tables_dir)
    return evidence.terminal_store_evidence(t, master_map_ingest(t.master_map))


def mapping_repair(
    spark: SparkSession, tables_dir: str, start: dt.date = MONTH_START, end: dt.date = MONTH_END
) -> DataFrame:
    """The store-days whose report changes once the mapping follows the evidence of the tills.

    Writes the corrected mapping, which any job that takes a mapping can use, to ``tables/corrected_mapping``
    and the corrected ids with their old and new stores to ``tables/mapping_corrections``.
    """
    t = Tables(spark, tables_dir)
    given = master_map_ingest_job(spark, tables_dir)
    fixes = write_table(evidence.mapping_corrections(evidence.terminal_store_evidence(t, given)), fresh_path(spark, "tables", "mapping_corrections"))
    corrected = write_table(evidence.corrected_mapping(given, fixes), fresh_path(spark, "tables", "corrected_mapping"))
    # The lines are read once: both reports need only their sums per id.
    summed = write_table(report.summed_payments(report.feed_payments(t, start, end)), fresh_path(spark, "tables", "summed_payments"))
    before, after = (report.reconciliation(t, start, end, mapping=m, payments=report.payments_of(summed)) for m in (given, corrected))
    return evidence.restated_reports(before, after)


def store_alias_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.store_alias_components(Tables(spark, tables_dir).master_map)


# ------------------------------------------------------------------ approximate monitoring

def approx_distinct_bills_by_store_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_bills_by_store_day(Tables(spark, tables_dir).pos_tenders)


def card_ticket_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.card_ticket_quantiles(Tables(spark, tables_dir).pos_tenders)


def approx_active_terminals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_active_terminals_by_day(Tables(spark, tables_dir).card_a_settlements)


def heavy_hitter_terminals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_hitter_terminals(Tables(spark, tables_dir).card_a_settlements)


# ------------------------------------------------------------------ history of daily reports

def history_path_for(spark: SparkSession, tables_dir: str, name: str = "daily_store_reconciliation") -> str:
    """The history table kept for one folder of landed tables, under the shared output folder."""
    import hashlib

    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return output_path(spark, "history", f"{name}-{digest}")


def reconciliation_history_upsert(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = MONTH_START,
    end: dt.date = MONTH_END,
    history_path: str | None = None,
    dates_per_commit: int = 7,
    rerun: bool = False,
) -> DataFrame:
    """Merge each business date's report into the history table, leaving committed dates alone unless ``rerun``."""
    from tillrecon.plans.history import upsert_history

    path = history_path or history_path_for(spark, tables_dir)
    return upsert_history(Tables(spark, tables_dir), path, start, end, rerun=rerun, dates_per_commit=dates_per_commit)


def report_restatements(
    spark: SparkSession, tables_dir: str, start: dt.date = MONTH_START, end: dt.date = MONTH_END,
    first_run: dt.date = dt.date(2023, 12, 2), last_run: dt.date = dt.date(2024, 1, 8), history_path: str | None = None,
) -> DataFrame:
    """Which store reports changed after they were first issued, run by run, because tenders or files came late."""
    path = history_path or history_path_for(spark, tables_dir, "report_restatements")
    issued = restatements.issue_reports(Tables(spark, tables_dir), path, start, end, first_run, last_run)
    return issued.select("run_date", "business_date", "store", "change", *REPORT_COLUMNS[1:], "previous_difference")
