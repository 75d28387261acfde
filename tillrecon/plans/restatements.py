"""Every version of the daily reports, as late tenders and files changed them.

Each morning's run takes in only what arrived since the run before, and adds it to the reports
as they stood. The folder of a history holds:

* ``arrived/<batch>``: money by the run that counts it, business date and store.
* ``versions/<batch>``: each store-day's report after every run that brought something for it.
* ``commits``: the runs that are done, with the batch that holds them.

A batch counts only once its runs are in the log, so after a stop the next call goes on with the
first run that isn't, and whatever the lost batch had written is never read.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrecon.functions.amounts import MONEY
from tillrecon.functions.dates import as_date
from tillrecon.operators.aggregates import sum_by
from tillrecon.operators.joins import align_feeds, map_to_store
from tillrecon.operators.relational import exclude_values
from tillrecon.plans import audit, feeds
from tillrecon.plans.mapping import feed_mapping, master_map_ingest
from tillrecon.plans.report import REPORT_COLUMNS, feed_payments, report_rows
from tillrecon.rules import EXCLUDED_STORES, REPORT_FEEDS
from tillrecon.session import path_exists
from tillrecon.sources.tables import Tables

COMMIT_DDL = "run_date date, batch string, last boolean, committed_at timestamp"
#: The hour at which the daily report is run.
RUN_HOUR = 8
AMOUNTS = [f"{feed}_amt" for feed in REPORT_FEEDS]
#: A difference needs both books, so a version also says which of them it has.
BOOKS = ("pos_present", "ledger_present")


def _cut(run: dt.date) -> Column:
    return F.lit(dt.datetime.combine(run, dt.time(RUN_HOUR))).cast("timestamp_ntz")


def _run_of(arrived: Column, first: dt.date, last: dt.date) -> Column:
    """The run that is the first to see what arrived at that time; the last one sees everything."""
    run = F.date_add(F.to_date(arrived - F.expr(f"interval {RUN_HOUR} hours")), 1)
    return F.coalesce(F.greatest(F.lit(first), F.least(F.lit(last), run)), F.lit(last))


def _arrivals(tables: Tables, start: dt.date, end: dt.date, first: dt.date, last: dt.date, since: dt.date, until: dt.date) -> DataFrame:
    """What the runs ``since`` to ``until`` take in, per (run_date, business_date, store) with a column for each feed.

    Money for a day that has no report yet waits for the first run after it.
    """
    files = tables.landing_files.select("feed", F.col("path").alias("src_file"), _run_of(F.col("modified_at"), first, last).alias("run_date"))
    new = files.where(F.col("run_date").between(since, until))
    # Ranges of file names reach the scans, so that a run reads little beyond the new files: one range for each feed.
    ranges = new.groupBy("feed").agg(F.min("src_file").alias("low"), F.max("src_file").alias("high")).collect()
    within = F.lit(False)
    for r in ranges:
        within |= F.col("src_file").between(r["low"], r["high"])

    def arrived(feed: str, lines: DataFrame) -> DataFrame:
        if feed == "pos":
            lines = lines if since == first else lines.where((F.col("posted_at") >= _cut(since - dt.timedelta(1))) | F.col("posted_at").isNull())
            lines = lines if until == last else lines.where(F.col("posted_at") < _cut(until))
            return lines.withColumn("run_date", _run_of(F.col("posted_at"), first, last))
        if until < last:
            return lines.where(within).join(new.drop("feed"), "src_file")
        seen = lines.join(files.drop("feed"), "src_file", "left")  # lines of files that no listing has count at last
        return seen.withColumn("run_date", F.coalesce("run_date", F.lit(last))).where(F.col("run_date") >= since)

    mapping = master_map_ingest(tables.master_map)
    keys = ["run_date", "business_date", "store"]
    reported = F.greatest("run_date", F.date_add("business_date", 1))
    totals = {}
    for feed, lines in feed_payments(tables, start, end, origin=True).items():
        summed = arrived(feed, lines).groupBy(reported.alias("run_date"), "business_date", "key").agg(F.sum("amount").cast(MONEY).alias("amount"))
        if feed == "pos":
            summed = summed.join(feeds.site_stores(tables.sites), F.col("key") == F.col("site_code"))
        elif feed == "ledger":
            summed = summed.withColumnRenamed("key", "store")
        else:
            summed = map_to_store(summed, feed_mapping(mapping, feed), "key", null_safe=feed != "finance")
        if feed == "card_b":  # its stores are in every report, idle or not
            days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("business_date")
            idle = feed_mapping(mapping, feed).select("store", days).distinct()
            idle = idle.withColumn("run_date", F.greatest(F.lit(first), F.date_add("business_date", 1))).where(F.col("run_date").between(since, until))
            summed = summed.select(*keys, "amount").unionByName(idle.select(*keys, F.lit(0).cast(MONEY).alias("amount")))
        totals[feed] = sum_by(exclude_values(summed, "store", EXCLUDED_STORES.get(feed, ())), keys, "amount", f"{feed}_amt")
    return align_feeds(totals, keys)


def _withdrawn_days(tables: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """Business dates with a file that fails its audit, and the first run that sees such a file."""
    files = tables.landing_files.select("path", _run_of(F.col("modified_at"), first, last).alias("run"))
    found = audit.landing_findings(tables.landing_files).select("path", F.col("load_date").alias("business_date"))
    return found.join(files, "path").groupBy("business_date").agg(F.min("run").alias("withdrawn"))


def _versions(arrived: DataFrame, standing: DataFrame, withdrawn: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """The reports after each run, from those ``standing`` before and the money that ``arrived``."""
    keys = ["run_date", "business_date", "store"]
    money = arrived.where(F.col("run_date").between(since, until)).select(*keys, *AMOUNTS, *BOOKS).unionByName(standing)
    money = money.join(withdrawn, "business_date", "left").where("withdrawn is null or run_date < withdrawn")
    gone = money.where(F.col("withdrawn").between(since, until)).select(F.col("withdrawn").alias("run_date"), "business_date", "store").distinct()
    events = money.drop("withdrawn").withColumn("gone", F.lit(False)).unionByName(gone.withColumn("gone", F.lit(True)), allowMissingColumns=True)
    per_run = events.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in AMOUNTS], *[F.max(c).alias(c) for c in (*BOOKS, "gone")])

    order = Window.partitionBy("business_date", "store").orderBy("run_date")  # one row per run at most
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing_now = per_run.select(
        *keys, "gone", *[F.sum(c).over(so_far).cast(MONEY).alias(c) for c in AMOUNTS],
        *[F.coalesce(F.max(c).over(so_far), F.lit(False)).alias(c) for c in BOOKS],
    )
    report = report_rows(standing_now, keep=("run_date", "gone", *BOOKS))
    figures = F.struct(*REPORT_COLUMNS[1:])
    before = F.lag(figures).over(order)
    change = F.when(F.col("gone"), "removed").when(F.col("before").isNull(), "new").when(F.col("before") != figures, "changed")
    return report.withColumn("before", before).where(F.col("run_date") >= since).select(
        *keys, change.alias("change"), *[F.when(~F.col("gone"), F.col(c)).alias(c) for c in REPORT_COLUMNS[1:]],
        F.col("before.difference").alias("previous_difference"), *BOOKS,
    )


def issue_reports(
    tables: Tables, history: str, start: dt.date | str, end: dt.date | str, first: dt.date | str, last: dt.date | str,
    until: dt.date | str | None = None, runs_per_commit: int = 13,
) -> DataFrame:
    """Run the reports of business dates ``start``..``end`` each morning from ``first`` on, and return what changed.

    Each run reports the dates before its own from the tenders posted and the files modified by then.
    ``last`` takes in all that is left, so no run can follow it. ``until`` stops earlier; a later call goes on
    from there. ``runs_per_commit`` runs are computed in one plan.

    The result has a row for each run, business date and store whose report is ``new``, ``changed`` or
    ``removed`` against the run before; dates with a file that fails its audit are removed when it is seen.
    """
    spark = tables.spark
    start, end, first, last = (as_date(d) for d in (start, end, first, last))
    until = as_date(until) if until else last
    log = os.path.join(history, "commits")

    def committed() -> list:  # one row for each run
        return spark.read.schema(COMMIT_DDL).parquet(log).collect() if path_exists(spark, log) else []

    def read(name: str, batches: list[str]) -> DataFrame:
        return spark.read.parquet(*[os.path.join(history, name, b) for b in batches])

    done = committed()
    run = max((r["run_date"] for r in done), default=first - dt.timedelta(1)) + dt.timedelta(1)
    if run <= until and any(r["last"] for r in done):
        raise ValueError(f"the last run has taken in everything, so there can be none on {run}")
    batches = sorted({r["batch"] for r in done})
    withdrawn = _withdrawn_days(tables, first, last)
    while run <= until:
        to = min(until, run + dt.timedelta(max(1, runs_per_commit) - 1))
        batch = uuid.uuid4().hex[:12]
        _arrivals(tables, start, end, first, last, run, to).write.parquet(os.path.join(history, "arrived", batch))
        if batches:
            newest = read("versions", batches).groupBy("business_date", "store").agg(
                F.max_by(F.struct("change", *AMOUNTS, *BOOKS), "run_date").alias("v"), F.max("run_date").alias("run_date")
            )
            standing = newest.where("v.change is distinct from 'removed'").select("run_date", "business_date", "store", "v.*").drop("change")
        else:
            standing = read("arrived", [batch]).select("run_date", "business_date", "store", *AMOUNTS, *BOOKS).where(F.lit(False))
        _versions(read("arrived", [*batches, batch]), standing, withdrawn, run, to).write.parquet(os.path.join(history, "versions", batch))
        runs = [(run + dt.timedelta(i), batch, to == last, dt.datetime.now()) for i in range((to - run).days + 1)]
        spark.createDataFrame(runs, COMMIT_DDL).coalesce(1).write.mode("append").parquet(log)
        batches.append(batch)
        run = to + dt.timedelta(1)
    return read("versions", batches).where("change is not null").drop(*BOOKS)
