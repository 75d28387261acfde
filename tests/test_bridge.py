"""The variance bridge equals reports run one after another on corrected tables."""

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tillrecon import jobs
from tillrecon.functions.amounts import comma_tolerant_amount
from tillrecon.functions.text import canonical_name
from tillrecon.plans.bridge import STEPS
from tillrecon.plans.report import Options, reconciliation
from tillrecon.sources.tables import FEED_TABLES, Tables


class Corrected(Tables):
    """The landed tables with some of them replaced."""

    def __init__(self, spark, root, replaced):
        super().__init__(spark, root)
        self.replaced = replaced

    def read(self, name):
        return self.replaced.get(name, super().read(name))


def test_steps_equal_successive_reports(spark, small):
    start, end = "2023-12-18", "2023-12-24"
    t = Tables(spark, small)
    plain = lambda c: F.coalesce(comma_tolerant_amount(c).cast("string"), F.lit("0")).alias(c)
    commas = t.card_b_settlements.withColumns({c: plain(c) for c in ("domestic_amt", "intnl_amt")})
    labels = {"credit card": "Credit Card", "paytm_edc_1": "Paytm_EDC_1"}
    label = F.col("mop_desc")
    for low, name in labels.items():
        label = F.when(canonical_name("mop_desc") == low, name).otherwise(label)
    tenders = t.pos_tenders.withColumn("mop_desc", label)
    once = {n: t.read(n).dropDuplicates([c for c in t.read(n).columns if c != "src_file"]) for n in FEED_TABLES.values()}
    once["card_b_settlements"] = once["card_b_settlements"].withColumns({c: plain(c) for c in ("domestic_amt", "intnl_amt")})

    zero = Options(missing_books="zero")
    dedup = Options(missing_books="zero", dedupe_mappings=True)
    signed = Options(missing_books="zero", dedupe_mappings=True, wallet_amount="signed")
    dated = Options(missing_books="zero", dedupe_mappings=True, wallet_amount="signed", basis="txn")
    stages = []
    for replaced, opts in (
        ({}, Options()), ({}, zero), ({}, dedup), ({"card_b_settlements": commas}, signed), ({"card_b_settlements": commas}, dated),
        ({"card_b_settlements": commas, "pos_tenders": tenders}, dated), ({**once, "pos_tenders": tenders}, dated),
    ):
        report = reconciliation(Corrected(spark, small, replaced), start, end, opts)
        stages.append({(r[0], r[1]): r[2] for r in report.select("business_date", "store", "difference").collect()})
    names = sorted(r[0] for r in t.sites.where("short_name is not null").select("short_name").collect())
    alike = {}
    for n in names:
        alike.setdefault(n.strip().lower(), n)
    renamed = defaultdict(Decimal)
    for (day, store), value in stages[-1].items():
        renamed[day, store if store in names else alike.get(store.strip().lower(), store)] += value
    stages.append(renamed)

    got = {(r.business_date, r.store): r for r in jobs.variance_bridge(spark, small, start, end).collect()}
    assert set(got) == {k for s in stages for k in s}
    for key, row in got.items():
        values = [s.get(key, Decimal(0)) for s in stages]
        assert row.reported == values[0] and row.unexplained == values[-1], key
        assert [row[s] for s in STEPS] == [b - a for a, b in zip(values, values[1:])], key


def test_unpaid_sales_stand_on_the_latest_days(spark, small):
    report = jobs.reconciliation_by_txn_date(spark, small).collect()
    want, stores = {}, defaultdict(list)
    for r in report:
        stores[r.store].append(r)
    for store, rows in stores.items():
        received, booked, before = sum(r.total_received for r in rows), Decimal(0), Decimal(0)
        for r in sorted(rows, key=lambda r: r.business_date):
            booked += r.pos_amt + r.ledger_amt
            unpaid = max(booked - received, Decimal(0))
            if unpaid != before:
                want[r.business_date, store] = (r.pos_amt + r.ledger_amt, unpaid - before)
            before = unpaid
    got = jobs.open_receivables_by_day(spark, small).collect()
    assert {(r.business_date, r.store): (r.books_amt, r.open_amt) for r in got} == want and len(got) == len(want)
