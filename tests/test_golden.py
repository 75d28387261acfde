"""The hand-made day of golden.py, checked against the report worked out by hand."""

from decimal import Decimal

import pytest

from tillrecon import jobs
from tillrecon.plans import audit, report
from tillrecon.plans.report import Options
from tillrecon.sources.tables import Tables

import golden


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    return golden.write(spark, str(tmp_path_factory.mktemp("golden")))


def _dec(rows):
    return [tuple(r[0:1]) + tuple(Decimal(x) for x in r[1:]) for r in rows]


def test_report_matches_hand_worked_result(spark, gold):
    got = jobs.daily_store_reconciliation(spark, gold).orderBy("store").collect()
    assert [tuple(r) for r in got] == _dec(golden.REPORT)


def test_variances_and_direction(spark, gold):
    got = {r.store: (r.difference, r.direction) for r in jobs.store_variances(spark, gold).collect()}
    assert got == {"S2": (Decimal("-29.75"), "over_received"), "S7": (Decimal("10.00"), "under_received")}
    row = jobs.any_store_variance(spark, gold).collect()[0]
    assert row.has_variance is True and row.variance_stores == 2


def test_missing_books_zero_shows_hidden_gap(spark, gold):
    got = {r.store: r.difference for r in jobs.reconciliation_missing_books_zero(spark, gold).collect()}
    assert got["S3"] == Decimal("30.00") and got["S7"] == Decimal("10.00") and got["S1"] == Decimal("0.00")
    masked = {r.store: (r.missing, r.hidden_gap) for r in jobs.masked_store_gaps(spark, gold).collect()}
    assert masked == {"S3": ("ledger", Decimal("30.00"))}


def test_control_totals(spark, gold):
    got = {r.feed: (r.input_amt, r.mapped_amt) for r in jobs.feed_control_totals(spark, gold).collect()}
    assert got["card_a"] == (Decimal("420.00"), Decimal("350.00"))
    assert got["wallet"] == (Decimal("269.25"), Decimal("260.25"))
    assert got["pos"] == (Decimal("998.50"), Decimal("965.50"))


def test_dedup_mappings_counts_repeated_terminal_once(spark, gold):
    got = {r.store: r.card_b_amt for r in jobs.reconciliation_dedup_mappings(spark, gold).collect()}
    assert got["S2"] == Decimal("30.00")


def test_signed_wallet_amounts(spark, gold):
    got = {r.store: r.wallet_amt for r in jobs.wallet_totals_signed_amounts(spark, gold).collect()}
    assert got == {"S1": Decimal("120.50"), "S2": Decimal("1229.25")}


def test_total_received_is_sum_of_parts(spark, gold):
    for r in jobs.daily_store_reconciliation(spark, gold).collect():
        assert r.total_received == r.card_a_amt + r.card_b_amt + r.finance_amt + r.wallet_amt


def test_failing_audit_blocks_the_day(spark, gold, tmp_path):
    bad = tmp_path / "bad"
    t = Tables(spark, gold)
    for name in ("pos_tenders", "sites", "ledger_entries", "card_a_settlements", "card_b_settlements",
                 "finance_invoices", "wallet_payments", "master_map", "pos_collections"):
        t.read(name).write.parquet(str(bad / f"{name}.parquet"))
    from pyspark.sql import functions as F

    landing = t.landing_files.withColumn(
        "file_name", F.when(F.col("feed") == "card_a", F.lit("a.CSV")).otherwise(F.col("file_name"))
    )
    landing.write.parquet(str(bad / "landing_files.parquet"))
    with pytest.raises(audit.LandingAuditError):
        jobs.daily_store_reconciliation(spark, str(bad), report_root=str(tmp_path / "reports"))
    assert not (tmp_path / "reports").exists()
    assert report.reconciliation(Tables(spark, str(bad)), golden.D, golden.D, Options()).count() == 0
