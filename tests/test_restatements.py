"""Issued reports equal a report over what had arrived by then, and a corrected mapping changes what it should."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillrecon import jobs
from tillrecon.plans import evidence
from tillrecon.plans.mapping import master_map_ingest
from tillrecon.plans.report import REPORT_COLUMNS, reconciliation
from tillrecon.plans.restatements import issue_reports
from tillrecon.sources.tables import Tables

import oracle

START, END, FIRST, LAST = dt.date(2023, 12, 1), dt.date(2023, 12, 31), dt.date(2023, 12, 2), dt.date(2024, 1, 8)
REPORT = ["business_date", *REPORT_COLUMNS]


class Arrived(Tables):
    """The tables as a run in the morning of ``day`` finds them."""

    def __init__(self, spark, root, day):
        super().__init__(spark, root)
        self.cut = F.lit(f"{day} 08:00:00").cast("timestamp_ntz")

    def read(self, name):
        df = super().read(name)
        if name == "pos_tenders":
            return df.where(F.col("posted_at") < self.cut)
        if name == "landing_files":
            return df.where(F.col("modified_at") < self.cut)
        if "src_file" in df.columns:
            return df.join(self.landing_files.select(F.col("path").alias("src_file")), "src_file", "left_semi")
        return df


@pytest.fixture(scope="module")
def issued(spark, small, tmp_path_factory):
    """A history whose first call stopped after some runs."""
    path = str(tmp_path_factory.mktemp("issued") / "history")
    early = issue_reports(Tables(spark, small), path, START, END, FIRST, LAST, until="2023-12-12", runs_per_commit=6)
    assert early.agg(F.max("run_date")).collect()[0][0] == dt.date(2023, 12, 12)
    return path, issue_reports(Tables(spark, small), path, START, END, FIRST, LAST)


def as_of(versions, day):
    seen = versions.where(F.col("run_date") <= F.lit(day)).groupBy("business_date", "store").agg(F.max_by(F.struct("*"), "run_date").alias("v"))
    return seen.where("v.change <> 'removed'").select("v.*").select(*REPORT)


@pytest.mark.parametrize("day", [dt.date(2023, 12, 7), dt.date(2023, 12, 12), dt.date(2023, 12, 30), LAST])
def test_each_run_reports_what_had_arrived(spark, small, issued, day):
    tables = Tables(spark, small) if day == LAST else Arrived(spark, small, day)
    want = reconciliation(tables, START, min(END, day - dt.timedelta(1))).select(*REPORT)
    assert oracle.diff_rows(as_of(issued[1], day).collect(), want.collect()) == ""


def test_every_row_is_a_change(spark, issued):
    last = {}
    for r in issued[1].orderBy("run_date").collect():
        key, figures = (r.business_date, r.store), tuple(r[c] for c in REPORT_COLUMNS[1:])
        before = last.get(key)
        assert r.change == ("removed" if r.difference is None else "changed" if before else "new")
        assert figures != before and r.previous_difference == (before[-1] if before else None)
        last[key] = None if r.change == "removed" else figures


def test_no_run_follows_the_last(spark, small, issued):
    assert issue_reports(Tables(spark, small), issued[0], START, END, FIRST, LAST).count() == issued[1].count()
    with pytest.raises(ValueError):
        issue_reports(Tables(spark, small), issued[0], START, END, FIRST, "2024-01-09")


def test_a_correction_replaces_all_rows_of_an_id(spark):
    mapping = spark.createDataFrame([  # made-up ids
        ("card_b", 1, "T1", "A", True), ("card_b", 2, "T1", "A", False), ("card_b", 3, None, "B", True), ("wallet", 1, "T1", "C", True),
    ], "feed string, ordinal bigint, map_key string, store string, is_first boolean")
    found = spark.createDataFrame([
        ("card_b", "T1", 9, "N1", 5, "A", 4), ("card_b", "T2", 3, "N2", 2, None, 0), ("card_b", "T3", 1, "N3", 1, None, 0),
        ("wallet", "T1", 8, "N4", 4, "C", 0), ("wallet", "T5", 5, "C", 5, "C", 5), ("card_a", "T6", 1, "N6", 1, None, 0),
    ], "feed string, id string, pairs bigint, likely_store string, likely_hits bigint, mapped_store string, mapped_hits bigint")
    out = evidence.corrected_mapping(mapping, evidence.mapping_corrections(found))
    assert {tuple(r) for r in out.select("feed", "ordinal", "map_key", "store", "is_first").collect()} == {
        ("card_b", 1, "T1", "N1", True), ("card_b", 3, None, "B", True), ("card_b", 4, "T2", "N2", True), ("card_b", 5, "T3", "N3", True),
        ("wallet", 1, "T1", "C", True), ("card_a", 1, "T6", "N6", True),
    }


def test_repair_restates_reports_and_needs_no_second_one(spark, small):
    t = Tables(spark, small)
    given = master_map_ingest(t.master_map)
    fixes = evidence.mapping_corrections(evidence.terminal_store_evidence(t, given))
    corrected = evidence.corrected_mapping(given, fixes)
    assert fixes.count() > 0 and evidence.mapping_corrections(evidence.terminal_store_evidence(t, corrected)).isEmpty()
    money = lambda m: {(r.business_date, r.store): (r.total_received, r.difference) for r in reconciliation(t, START, END, mapping=m).collect()}
    before, after = money(given), money(corrected)
    want = {k: (*before.get(k, (0, 0)), *after.get(k, (0, 0))) for k in before.keys() | after.keys() if before.get(k, (0, 0)) != after.get(k, (0, 0))}
    got = {(r.business_date, r.store): (r.received_before, r.difference_before, r.received_after, r.difference_after) for r in jobs.mapping_repair(spark, small).collect()}
    assert got == want and got
