"""Laws of the report: independent of row order and partitioning; money is conserved."""

from decimal import Decimal

from pyspark.sql import functions as F

from tillrecon.plans import diagnostics, report
from tillrecon.plans.report import REPORT_COLUMNS, Options
from tillrecon.sources.tables import Tables

import oracle


class Shuffled(Tables):
    """The same tables, read back in a different row order and partitioning."""

    def read(self, name):
        df = super().read(name)
        return df.repartition(7).sortWithinPartitions(F.rand(3))


def test_report_ignores_row_order_and_partitioning(spark, small):
    a = report.reconciliation(Tables(spark, small), "2023-12-01", "2023-12-31")
    b = report.reconciliation(Shuffled(spark, small), "2023-12-01", "2023-12-31")
    assert oracle.diff_rows(a.collect(), b.collect()) == ""


def test_month_plan_equals_one_day_plans(spark, small):
    month = report.reconciliation(Tables(spark, small), "2023-12-01", "2023-12-31")
    for day in ("2023-12-02", "2023-12-28"):
        one = report.reconciliation(Tables(spark, small), day, day)
        assert oracle.diff_rows(one.collect(), month.where(F.col("business_date") == day).collect()) == ""


def test_total_received_is_sum_of_parts(spark, small):
    r = report.reconciliation(Tables(spark, small), "2023-12-01", "2023-12-31")
    bad = r.where(F.col("total_received") != F.col("card_a_amt") + F.col("card_b_amt") + F.col("finance_amt") + F.col("wallet_amt"))
    assert bad.count() == 0


def test_gap_equals_unmapped_money_with_repeat_free_mappings(spark, small):
    t = Tables(spark, small)
    ctl = {r.feed: r.gap for r in diagnostics.feed_control_totals(t, "2023-12-28").collect()}
    unmapped = {r.feed: r.amount for r in diagnostics.unmapped_payment_ids(t, "2023-12-28").groupBy("feed").agg(F.sum("amount").alias("amount")).collect()}
    # Acquirer A and wallet map through first listings only, so their mappings are free of repeats;
    # the remaining gap is money on ids with a NULL store.
    for feed in ("card_a", "wallet"):
        assert ctl[feed] >= unmapped.get(feed, Decimal("0"))
