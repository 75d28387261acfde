"""Copies of the till database's tables, next to the landed feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrecon.session import fresh_path, path_exists
from tillrecon.sources.sinks import write_table


def merge_tenders(spark: SparkSession, tenders: DataFrame, out: str) -> DataFrame:
    """Add to ``pos_tenders`` under ``out`` what was posted since the last run; returns the whole table.

    ``tenders`` is any DataFrame with ``posted_at``, such as a JDBC table, whose database then reads
    only those rows. The last posting day seen may have been under way, so it is read again
    and replaced as a whole, as is every later one. The day is noted only after all days
    are written: a run that stops before is simply repeated.
    """
    table, marks = os.path.join(out, "pos_tenders.parquet"), os.path.join(out, "pos_tender_marks.parquet")
    last = spark.read.parquet(marks).agg(F.max("posted_on")).first()[0] if path_exists(spark, marks) else None
    new = tenders if last is None else tenders.where(F.col("posted_at") >= F.lit(last).cast("timestamp_ntz"))
    new = write_table(new.withColumn("posted_on", F.to_date("posted_at")), fresh_path(spark, "tills", "tenders"))
    days = new.agg(F.max("posted_on").alias("posted_on")).where("posted_on is not null")
    if last is None and days.isEmpty():
        new.write.mode("overwrite").parquet(table)
    else:
        mode = "static" if last is None else "dynamic"
        new.repartition("posted_on").write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("posted_on").parquet(table)
        days.write.mode("append").parquet(marks)
    return spark.read.parquet(table)


def replace_sites(spark: SparkSession, sites: DataFrame, out: str) -> DataFrame:
    """Write the site directory, a few hundred rows, anew."""
    path = os.path.join(out, "sites.parquet")
    write_table(sites, fresh_path(spark, "tills", "sites")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
