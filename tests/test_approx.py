"""Approximate monitors against brute-force exact answers, within their stated error."""

import math

import pytest
from pyspark.sql import functions as F

from tillrecon import jobs
from tillrecon.functions.text import strip_apostrophes
from tillrecon.sources.tables import Tables


@pytest.fixture(scope="module")
def mid(data_root):
    import os

    return os.path.join(data_root, "sf0.01")


def _within(pairs, tight=0.05, loose=0.15):
    rel = [abs(a - e) / e if e else float(a != e) for a, e in pairs]
    assert max(rel) <= loose
    assert sum(r <= tight for r in rel) >= 0.95 * len(rel)


def test_distinct_bills(spark, mid):
    got = jobs.approx_distinct_bills_by_store_day(spark, mid)
    t = Tables(spark, mid).pos_tenders
    exact = t.groupBy("site_code", F.to_date("bill_date").alias("business_date")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("bill_no").alias("d")
    )
    j = got.join(exact, ["site_code", "business_date"], "full_outer").collect()
    assert all(r.tender_rows == r.n for r in j)
    _within([(r.approx_bills, r.d) for r in j])


def test_active_terminals(spark, mid):
    got = jobs.approx_active_terminals_by_day(spark, mid)
    raw = Tables(spark, mid).card_a_settlements
    exact = raw.groupBy("load_date").agg(F.count(F.lit(1)).alias("n"), F.countDistinct(strip_apostrophes("tid")).alias("d"))
    j = got.join(exact, "load_date", "full_outer").collect()
    assert all(r.lines == r.n for r in j)
    _within([(r.approx_terminals, r.d) for r in j])


def test_ticket_quantiles_rank_error(spark, mid):
    got = {r.site_code: r for r in jobs.card_ticket_quantiles(spark, mid).collect()}
    t = Tables(spark, mid).pos_tenders.where((F.col("mop_desc") == "Credit Card") & F.col("base_amt").isNotNull())
    vals = t.groupBy("site_code").agg(F.sort_array(F.collect_list("base_amt")).alias("v")).collect()
    assert set(got) == {r.site_code for r in vals}
    for r in vals:
        v, n = r.v, len(r.v)
        assert got[r.site_code].tender_rows == n
        for q, est in ((0.5, got[r.site_code].p50), (0.9, got[r.site_code].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters(spark, mid):
    got = {r.tid: r.approx_lines for r in jobs.heavy_hitter_terminals(spark, mid).collect()}
    tids = Tables(spark, mid).card_a_settlements.select(strip_apostrophes("tid").alias("tid")).where(F.col("tid").isNotNull())
    exact = {r.tid: r["count"] for r in tids.groupBy("tid").count().collect()}
    n = sum(exact.values())
    for tid, c in exact.items():
        if c > 0.01 * n:
            assert tid in got
        if c < 0.005 * n:
            assert tid not in got
    for tid, a in got.items():
        assert abs(a - exact[tid]) <= 0.001 * n


def test_heavy_hitters_with_few_counters_still_bounded(spark, mid):
    from tillrecon.plans.approx import heavy_hitter_terminals

    raw = Tables(spark, mid).card_a_settlements.repartition(4)
    got = {r.tid: r.approx_lines for r in heavy_hitter_terminals(raw, counters=100).collect()}
    tids = raw.select(strip_apostrophes("tid").alias("tid")).where(F.col("tid").isNotNull())
    exact = {r.tid: r["count"] for r in tids.groupBy("tid").count().collect()}
    n = sum(exact.values())
    for tid, a in got.items():
        assert exact[tid] <= a <= exact[tid] + n / 51
