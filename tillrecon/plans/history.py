"""A history table of daily reports, merged by business date and store.

Layout under ``history_path``:

* ``data/business_date=<d>/`` — the report rows of each committed date, as
  parquet. Writing a date replaces that date's partition only (dynamic
  partition overwrite), which inserts new stores, updates changed ones and
  deletes vanished ones, and leaves every other date untouched.
* ``commits/`` — an append-only log of ``(business_date, status,
  committed_at, findings)``; ``status`` is ``committed``, ``empty`` (a report without
  rows, so whatever an earlier one had is gone) or ``skipped`` (a landed file of the date failed an audit). A date is logged only after its
  partition write has committed, so after a stop the run resumes at the first
  date that isn't committed, and rewriting a half-written date gives the same
  rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillrecon.functions.dates import as_date
from tillrecon.plans import audit, report
from tillrecon.plans.report import REPORT_COLUMNS, Options
from tillrecon.session import path_exists
from tillrecon.sources.tables import Tables

COMMIT_DDL = "business_date date, status string, committed_at timestamp, findings array<string>"


def committed_dates(spark, history_path: str) -> DataFrame:
    """The commit log: one row per date and attempt that finished."""
    path = os.path.join(history_path, "commits")
    if not path_exists(spark, path):
        return spark.createDataFrame([], COMMIT_DDL)
    return spark.read.schema(COMMIT_DDL).parquet(path)


def _latest(spark, history_path: str) -> DataFrame:
    """What became of each date at its last attempt."""
    return committed_dates(spark, history_path).groupBy("business_date").agg(F.max_by("status", "committed_at").alias("status"))


def read_history(spark, history_path: str) -> DataFrame:
    cols = ["business_date", *REPORT_COLUMNS]
    path = os.path.join(history_path, "data")
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"business_date date, {report.REPORT_DDL}")
    valid = _latest(spark, history_path).where("status = 'committed'").select("business_date")
    return spark.read.parquet(path).join(valid, "business_date", "left_semi").select(*cols)


def upsert_history(
    tables: Tables,
    history_path: str,
    start: dt.date | str,
    end: dt.date | str,
    rerun: bool = False,
    dates_per_commit: int = 1,
    opts: Options = Options(),
) -> DataFrame:
    """Merge the reports of ``start``..``end`` into the history, ascending by date.

    Dates already committed are passed over unless ``rerun``; skipped dates are tried again. Dates are
    processed ``dates_per_commit`` at a time: one Spark job computes those
    dates' reports in one plan and replaces their partitions, then their
    commit records are appended. Dates whose landed files fail an audit are
    logged as ``skipped`` with the findings and not written, which also withdraws the
    rows that an earlier run committed for them.
    """
    spark = tables.spark
    lo, hi = as_date(start), as_date(end)
    wanted = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    if not rerun:
        done = {r[0] for r in _latest(spark, history_path).where("status <> 'skipped'").select("business_date").collect()}
        wanted = [d for d in wanted if d not in done]
    data_path = os.path.join(history_path, "data")
    commits_path = os.path.join(history_path, "commits")
    # The audit findings of the whole range in one job: a few rows per failing date.
    failed = audit.failed_days(tables.landing_files, lo, hi).collect() if wanted else []
    bad_days = {r["business_date"]: [f["message"] for f in r["findings"]] for r in failed}
    for i in range(0, len(wanted), max(1, dates_per_commit)):
        chunk = wanted[i : i + max(1, dates_per_commit)]
        c_lo, c_hi = chunk[0], chunk[-1]
        bad = {d: bad_days[d] for d in chunk if d in bad_days}
        good = [d for d in chunk if d not in bad]
        empty: set[dt.date] = set()
        if good:
            rows = report.reconciliation(tables, c_lo, c_hi, opts, skip_failed_days=False)
            rows = rows.where(F.col("business_date").isin(good)).select("business_date", *REPORT_COLUMNS)
            written = Observation()
            counts = [F.count_if(F.col("business_date") == F.lit(d)).alias(d.isoformat()) for d in good]
            (
                rows.observe(written, *counts).repartition("business_date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("business_date")
                .parquet(data_path)
            )
            empty = {d for d in good if not written.get[d.isoformat()]}
        log = [(d, "skipped" if d in bad else "empty" if d in empty else "committed", dt.datetime.now(), bad.get(d)) for d in chunk]
        spark.createDataFrame(log, COMMIT_DDL).coalesce(1).write.mode("append").parquet(commits_path)
    return read_history(spark, history_path)
