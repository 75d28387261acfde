"""Streaming jobs stopped and restarted on their checkpoint: nothing lost, nothing twice."""

import os

from pyspark.sql import functions as F

from tillrecon.plans.mapping import master_map_ingest
from tillrecon.sources.tables import Tables
from tillrecon.streaming import jobs as sj

import oracle


def _arrive(df, folder, i):
    df.coalesce(1).write.parquet(os.path.join(folder, f"arrival-{i:04d}"))


def _stream(spark, like, folder):
    return spark.readStream.schema(like.schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "arrival-*"))


def test_pos_totals_survive_restart(spark, small, tmp_path):
    tenders = Tables(spark, small).pos_tenders
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ck")
    early = tenders.where(F.col("posted_at") < "2023-12-15")
    _arrive(early, land, 0)
    sj.start_pos_tender_totals(_stream(spark, tenders, land), sink, ck).awaitTermination()
    _arrive(tenders.where(F.col("posted_at") >= "2023-12-15"), land, 1)
    # The second run re-reads nothing from the first arrival and adds the late rows to old days.
    sj.start_pos_tender_totals(_stream(spark, tenders, land), sink, ck).awaitTermination()
    sj.start_pos_tender_totals(_stream(spark, tenders, land), sink, ck).awaitTermination()
    want = sj.pos_tender_totals(tenders)
    assert oracle.diff_rows(sj.read_pos_tender_totals(spark, sink).collect(), want.collect()) == ""


def test_dedupe_emits_each_line_once_across_restarts(spark, small, tmp_path):
    lines = Tables(spark, small).card_a_settlements
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _arrive(lines, land, 0)
    sj.start_card_a_dedupe(_stream(spark, lines, land), sink, ck).awaitTermination()
    _arrive(lines.limit(50), land, 1)  # the same lines delivered again
    sj.start_card_a_dedupe(_stream(spark, lines, land), sink, ck).awaitTermination()
    assert oracle.diff_rows(sj.read_parquet_sink(spark, sink).collect(), lines.distinct().collect()) == ""


def test_wallet_totals_by_transaction_day(spark, small, tmp_path):
    t = Tables(spark, small)
    lines = t.wallet_payments
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ck")
    for i, (lo, hi) in enumerate([("2023-12-01", "2023-12-15"), ("2023-12-16", "2023-12-31")]):
        _arrive(lines.where(F.col("load_date").between(lo, hi)), land, i)
        mapping = master_map_ingest(t.master_map)
        sj.start_wallet_store_day_totals(_stream(spark, lines, land), mapping, sink, ck).awaitTermination()
    want = sj.wallet_store_day_totals(lines, master_map_ingest(t.master_map))
    assert oracle.diff_rows(sj.read_wallet_store_day_totals(spark, sink).collect(), want.collect()) == ""


def test_bounded_dedupe_catches_repeats_landing_within_its_window(spark, small, tmp_path):
    lines = Tables(spark, small).card_a_settlements
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ck")
    early = lines.where(F.col("load_date") <= "2023-12-15")
    _arrive(early, land, 0)
    sj.start_card_a_dedupe(_stream(spark, lines, land), sink, ck, within_days=40).awaitTermination()
    # The rest of the month, plus copies of lines that landed a few days earlier.
    _arrive(lines.where(F.col("load_date") > "2023-12-15"), land, 1)
    _arrive(early.where(F.col("load_date") >= "2023-12-12"), land, 2)
    sj.start_card_a_dedupe(_stream(spark, lines, land), sink, ck, within_days=40).awaitTermination()
    assert oracle.diff_rows(sj.read_parquet_sink(spark, sink).collect(), lines.distinct().collect()) == ""


def test_bounded_dedupe_keeps_new_lines_that_land_late(spark, small, tmp_path):
    lines = Tables(spark, small).card_a_settlements
    land, sink, ck = str(tmp_path / "land"), str(tmp_path / "sink"), str(tmp_path / "ck")
    for i, part in enumerate((lines.where("load_date > '2023-12-20'"), lines.where("load_date <= '2023-12-20'"))):
        _arrive(part, land, i)
        sj.start_card_a_dedupe(_stream(spark, lines, land), sink, ck, within_days=3).awaitTermination()
    assert oracle.diff_rows(sj.read_parquet_sink(spark, sink).collect(), lines.distinct().collect()) == ""
