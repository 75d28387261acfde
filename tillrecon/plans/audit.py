"""Checks on landed files: allowed file endings and required header columns.

Both run over the whole landing listing as one job and return one finding per
problem file. A business date with any finding among its own files is not
reconciled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrecon.functions.dates import as_date
from tillrecon.rules import ALLOWED_EXTENSIONS, REQUIRED_HEADERS


class LandingAuditError(RuntimeError):
    """A business date's landed files failed the extension or header audit."""


def _extension_ok(file_name: Column, feed: Column) -> Column:
    ok = F.lit(False)
    for name, endings in ALLOWED_EXTENSIONS.items():
        ends = F.lit(False)
        for e in endings:
            ends = ends | file_name.endswith(e)
        ok = ok | ((feed == F.lit(name)) & ends)
    return ok


def _allowed_text(feed: Column) -> Column:
    text = F.lit("no endings (unknown feed)")
    for name, endings in ALLOWED_EXTENSIONS.items():
        text = F.when(feed == F.lit(name), F.lit(", ".join(endings))).otherwise(text)
    return text


def landing_extension_audit(landing: DataFrame) -> DataFrame:
    """Files whose name ends with none of its feed's allowed endings (case-sensitive)."""
    bad = landing.where(~F.coalesce(_extension_ok(F.col("file_name"), F.col("feed")), F.lit(False)))
    return bad.select(
        "feed",
        "path",
        "load_date",
        F.lit("error").alias("severity"),
        F.concat(
            F.lit("File "), F.col("file_name"), F.lit(" of feed "), F.coalesce(F.col("feed"), F.lit("?")),
            F.lit(" must end with one of: "), _allowed_text(F.col("feed")), F.lit("."),
        ).alias("message"),
    )


def _required(feed: Column) -> Column:
    req = F.lit(None).cast("array<string>")
    for name, cols in REQUIRED_HEADERS.items():
        req = F.when(feed == F.lit(name), F.array(*[F.lit(c) for c in cols])).otherwise(req)
    return req


def missing_headers(feed: Column, header_cells: Column) -> Column:
    """Required names of ``feed`` absent from ``header_cells``, in rule order."""
    return F.filter(_required(feed), lambda x: ~F.coalesce(F.array_contains(header_cells, x), F.lit(False)))


def landing_header_audit(landing: DataFrame) -> DataFrame:
    """Files whose header lacks a column its feed job reads, naming the missing ones."""
    with_missing = landing.where(F.col("header_cells").isNotNull()).withColumn(
        "missing", missing_headers(F.col("feed"), F.col("header_cells"))
    )
    bad = with_missing.where(F.col("missing").isNotNull() & (F.size("missing") > 0))
    return bad.select(
        "feed",
        "path",
        "load_date",
        F.lit("error").alias("severity"),
        "missing",
        F.concat(
            F.lit("File "), F.col("path"), F.lit(" lacks column(s): "),
            F.concat_ws(", ", "missing"), F.lit("."),
        ).alias("message"),
    )


def landing_findings(landing: DataFrame) -> DataFrame:
    """Both audits as one table: (path, check, feed, load_date, missing, message)."""
    ext = landing_extension_audit(landing).select(
        "path", F.lit("extension").alias("check"), "feed", "load_date",
        F.lit(None).cast("array<string>").alias("missing"), "message",
    )
    hdr = landing_header_audit(landing).select(
        "path", F.lit("header").alias("check"), "feed", "load_date", "missing", "message",
    )
    return ext.unionByName(hdr)


def failed_days(landing: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Business dates in ``[start, end]`` with a failing file, and their findings.

    One row per date: (business_date, findings array of check/path/message).
    """
    f = landing_findings(
        landing.where(F.col("load_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    )
    return f.groupBy(F.col("load_date").alias("business_date")).agg(
        F.sort_array(F.collect_list(F.struct("path", "check", "message"))).alias("findings")
    )


def assert_day_passes(landing: DataFrame, day: dt.date | str) -> None:
    """Fail before any output is produced if a file of ``day`` fails an audit.

    The landing listing holds a few files per feed and day, so the findings of
    one date are a handful of rows.
    """
    findings = landing_findings(landing.where(F.col("load_date") == F.lit(as_date(day))))
    rows = findings.select("path", "check", "message").collect()
    if rows:
        detail = "; ".join(r["message"] for r in rows)
        raise LandingAuditError(f"landed files of {as_date(day)} fail the audit: {detail}")
