"""Writers for reports and typed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrecon.functions.dates import as_date


def write_report_csv(report: DataFrame, root: str, business_date: dt.date | str) -> str:
    """Write one date's report as a single headered CSV file, sorted by store.

    Reports live under ``root/business_date=<date>/``; writing a date again
    replaces only that date's report (dynamic partition overwrite). The write
    is one job: if any task fails nothing is committed, so a partial report is
    never visible. The report has one row per store, so one task writes it.
    """
    day = as_date(business_date)
    out = report.withColumn("business_date", F.lit(day)).repartition(1).sortWithinPartitions("business_date", "store")
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        # Store names are exact text: keep their outer spaces.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("business_date")
        .csv(root)
    )
    return f"{root}/business_date={day.isoformat()}"


def write_report_csvs(reports: DataFrame, root: str) -> None:
    """Write the reports of many dates at once, each as one headered CSV file sorted by store."""
    (
        reports.repartition("business_date").sortWithinPartitions("business_date", "store")
        .write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .partitionBy("business_date").csv(root)
    )


def read_report_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).option("header", True).csv(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new parquet table at ``path`` and return a scan of it.

    ``path`` must not exist yet; nothing is replaced. Reading the written table
    back cuts the lineage, so later jobs restart from the table rather than
    recomputing from the raw lines.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
