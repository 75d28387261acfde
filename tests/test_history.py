"""The history table: reruns replace a date, restarts resume, the result equals the month's reports."""

from pyspark.sql import functions as F

from tillrecon import jobs
from tillrecon.plans.history import committed_dates, read_history, upsert_history
from tillrecon.plans.report import REPORT_COLUMNS, reconciliation
from tillrecon.session import output_path
from tillrecon.sources.tables import Tables

import oracle


def test_resume_and_rerun(spark, small, tmp_path):
    t = Tables(spark, small)
    path = str(tmp_path / "history")
    # A run that stopped after the first week.
    upsert_history(t, path, "2023-12-01", "2023-12-07", dates_per_commit=3)
    assert committed_dates(spark, path).count() == 7
    # The restart covers the month and only processes the missing dates.
    upsert_history(t, path, "2023-12-01", "2023-12-31", dates_per_commit=7)
    log = committed_dates(spark, path)
    first_week_skipped = log.where("business_date = '2023-12-06'").count()
    assert log.count() == 30 + first_week_skipped and first_week_skipped == 2 and log.select("business_date").distinct().count() == 31
    want = reconciliation(t, "2023-12-01", "2023-12-31").select("business_date", *REPORT_COLUMNS)
    assert oracle.diff_rows(read_history(spark, path).collect(), want.collect()) == ""
    # Rerunning a date replaces only that date's rows.
    upsert_history(t, path, "2023-12-28", "2023-12-28", rerun=True)
    assert oracle.diff_rows(read_history(spark, path).collect(), want.collect()) == ""
    skipped = log.where(F.col("status") == "skipped").select("business_date").collect()
    assert {r[0].isoformat() for r in skipped} >= {"2023-12-06", "2023-12-11", "2023-12-19", "2023-12-23"}


def test_a_date_follows_its_latest_audit(spark, small, tmp_path):
    t, path, day = Tables(spark, small), str(tmp_path / "history"), "2023-12-28"

    class Listed(Tables):
        """The same tables with a made-up landing listing."""

        def __init__(self, header):
            super().__init__(spark, small)
            self.landing_files = t.landing_files.withColumn(
                "header_cells", F.when(F.col("load_date") == day, header).otherwise(F.col("header_cells"))
            )

    broken, whole = Listed(F.array(F.lit(None).cast("string"))), Listed(F.col("header_cells"))
    for tables, rerun, filled in ((broken, False, False), (whole, False, True), (broken, True, False)):
        assert (upsert_history(tables, path, day, day, rerun=rerun).count() > 0) == filled


def test_a_report_without_rows_deletes_the_earlier_one(spark, small, tmp_path):
    path, day = str(tmp_path / "history"), "2023-12-28"

    class Emptied(Tables):
        """The same tables after everything but the landing listing was taken out."""

        def read(self, name):
            df = super().read(name)
            return df if name == "landing_files" else df.where(F.lit(False))

    assert upsert_history(Tables(spark, small), path, day, day).count() > 0
    assert upsert_history(Emptied(spark, small), path, day, day, rerun=True).count() == 0
    assert [r.status for r in committed_dates(spark, path).orderBy("committed_at").collect()] == ["committed", "empty"]


def test_the_month_report_records_skipped_dates(spark, small):
    month = jobs.reconciliation_all_days(spark, small)
    skipped = spark.read.parquet(output_path(spark, "skipped_dates"))
    assert {"2023-12-06", "2023-12-19"} <= {r[0].isoformat() for r in skipped.select("business_date").collect()}
    assert skipped.where("size(findings) = 0").isEmpty()
    assert month.join(skipped, "business_date").isEmpty()
