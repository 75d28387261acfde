"""The POS database: tenders and the site directory over JDBC.

Executors hold the connections. The tender filter and the per-site, per-tender
aggregate run inside the database (as the source system's own query does), so
only one row per site and tender crosses the network; the site directory is a
small two-column read. Table reads can be split into ``num_partitions``
parallel range reads on a numeric column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillrecon.functions.dates import as_date
from tillrecon.rules import COUNTED_TENDERS


def scan_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """The result of ``query``, run by the database."""
    r = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()


def scan_jdbc_table(
    spark: SparkSession, url: str, table: str, columns: list[str] | None = None, properties: dict | None = None,
    partition_column: str | None = None, lower: int | None = None, upper: int | None = None, num_partitions: int = 1,
) -> DataFrame:
    """A table, optionally read as ``num_partitions`` parallel ranges of ``partition_column``."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        r = (
            r.option("partitionColumn", partition_column).option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", num_partitions)
        )
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    df = r.load()
    return df.select(*columns) if columns else df


def site_tender_totals_sql(table: str, day: dt.date | str, tenders=COUNTED_TENDERS) -> str:
    """Database-side per site and tender amount and latest bill time for one business day."""
    d = as_date(day)
    nxt = d + dt.timedelta(days=1)
    labels = ", ".join("'" + t.replace("'", "''") + "'" for t in tenders)
    return (
        f"SELECT site_code, mop_desc, SUM(base_amt) AS total_amt, MAX(bill_date) AS max_bill_at, "
        f"COUNT(*) AS tender_rows FROM {table} "
        f"WHERE mop_desc IN ({labels}) AND bill_date >= TIMESTAMP '{d} 00:00:00' "
        f"AND bill_date < TIMESTAMP '{nxt} 00:00:00' GROUP BY site_code, mop_desc"
    )
