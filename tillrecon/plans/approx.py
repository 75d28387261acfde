"""Approximate monitoring counts: distinct bills and terminals, ticket quantiles,
heavy-hitter terminals. Each is one pass over the lines with a bounded
per-group sketch (HyperLogLog++, Greenwald-Khanna style quantile summaries,
frequent-item sketches), so memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrecon.functions.text import strip_apostrophes

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Log of the sketch size for bills: 1.6% standard error, and small groups ship small sketches.
BILLS_LG_K = 12
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_bills_by_store_day(tenders: DataFrame) -> DataFrame:
    """Per site and day: exact tender rows and an estimate of distinct bills."""
    return tenders.groupBy("site_code", F.to_date("bill_date").alias("business_date")).agg(
        F.count(F.lit(1)).alias("tender_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("bill_no", F.lit(BILLS_LG_K))).alias("approx_bills"),
    )


def approx_active_terminals_by_day(raw: DataFrame) -> DataFrame:
    """Per landing day: exact lines and an estimate of distinct acquirer A terminals."""
    return raw.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(strip_apostrophes("tid"), DISTINCT_RSD).alias("approx_terminals"),
    )


def card_ticket_quantiles(tenders: DataFrame, tender: str = "Credit Card") -> DataFrame:
    """Per site: card tender count and approximate median and 90th percentile ticket."""
    t = tenders.where((F.col("mop_desc") == tender) & F.col("base_amt").isNotNull())
    q = F.percentile_approx("base_amt", [0.5, 0.9], QUANTILE_ACCURACY)
    g = t.groupBy("site_code").agg(F.count(F.lit(1)).alias("tender_rows"), q.alias("_q"))
    return g.select("site_code", "tender_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_hitter_terminals(raw: DataFrame, share: float = 0.01, counters: int = 5000) -> DataFrame:
    """Terminals carrying more than ``share`` of the acquirer A lines, found in one pass.

    A sketch of ``counters`` items counts the lines per terminal; it never undercounts, and
    overcounts by less than ``2.7 / counters`` of all lines. Terminals whose estimate
    passes three quarters of the threshold are returned, so none above the threshold is
    missed and none below half of it is returned.
    """
    tids = raw.select(strip_apostrophes("tid").alias("tid")).where(F.col("tid").isNotNull())
    most = min(counters, int(2 / share))  # more than can pass
    top = F.expr(f"approx_top_k(tid, {most}, {counters})")
    found = tids.agg(top.alias("top"), F.count(F.lit(1)).alias("n")).select("n", F.explode("top").alias("t"))
    return found.where(F.col("t.count") > F.col("n") * F.lit(0.75 * share)).select(
        F.col("t.item").alias("tid"), F.col("t.count").cast("bigint").alias("approx_lines")
    )
