"""Streaming versions of the feed jobs.

Each ``start_*`` function takes a streaming DataFrame of landed rows (for
example ``spark.readStream.schema(...).parquet(folder)`` over a folder that
new files arrive in), a sink path and a checkpoint path, and starts a
Structured Streaming query. Progress and state live in the checkpoint, so a
query restarted on the same checkpoint continues where it stopped: no row is
lost and none is counted twice. ``read_*`` functions return the current
result from the sink.

State: the running aggregates keep one entry per (site or store, day,
tender) — bounded by the calendar, not by the number of rows — and keep it
without a watermark, because lines may land days after their business date
and none may be dropped as late. The exact de-duplication keeps one entry per
distinct line; for large volumes use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
local disk of the executors and in the checkpoint, or bound the state with
``within_days`` (see :func:`distinct_lines`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillrecon.functions.amounts import MONEY
from tillrecon.plans import audit, feeds
from tillrecon.plans.mapping import feed_mapping
from tillrecon.streaming.sinks import batch_writer, latest_per_key

POS_TOTAL_KEYS = ("site_code", "business_date", "mop_desc")
POS_TOTAL_DDL = (
    "site_code bigint, business_date date, mop_desc string, tender_rows bigint, amount decimal(18,2), "
    "last_posted_at timestamp_ntz"
)
WALLET_TOTAL_KEYS = ("store", "txn_day")
WALLET_TOTAL_DDL = "store string, txn_day date, wallet_amt decimal(18,2), lines bigint"


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict | None, **sink) -> StreamingQuery:
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if "foreach_batch" in sink:
        return w.outputMode(sink.get("mode", "update")).foreachBatch(sink["foreach_batch"]).start()
    return w.outputMode("append").format("parquet").option("path", sink["path"]).start()


# ------------------------------------------------------------------ POS tenders

def pos_tender_totals(tenders: DataFrame) -> DataFrame:
    """Running per site, bill day and tender: rows, amount (NULL when all NULL), latest posting."""
    return tenders.groupBy(
        "site_code", F.to_date("bill_date").alias("business_date"), "mop_desc"
    ).agg(
        F.count(F.lit(1)).alias("tender_rows"),
        F.sum("base_amt").cast(MONEY).alias("amount"),
        F.max("posted_at").alias("last_posted_at"),
    )


def start_pos_tender_totals(tenders: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(pos_tender_totals(tenders), "pos_tender_totals", checkpoint, trigger, foreach_batch=batch_writer(sink_path))


def read_pos_tender_totals(spark: SparkSession, sink_path: str) -> DataFrame:
    return latest_per_key(spark, sink_path, POS_TOTAL_KEYS, POS_TOTAL_DDL)


# ------------------------------------------------------------------ landing audit

def landing_findings(landing: DataFrame) -> DataFrame:
    """Extension and header findings of each arriving landed file; stateless, so each file is checked once."""
    return audit.landing_findings(landing).select("path", "check", "feed", "load_date", "missing")


def start_landing_audit(landing: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(landing_findings(landing), "landing_audit", checkpoint, trigger, path=sink_path)


def read_parquet_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """Rows committed by a file sink (its metadata log lists only committed files)."""
    return spark.read.parquet(sink_path)


# ------------------------------------------------------------------ acquirer A de-duplication

def distinct_lines(lines: DataFrame, within_days: int | None = None) -> DataFrame:
    """Each distinct line once, on first arrival; every column takes part, NULLs equal.

    By default every line ever seen stays in the state, so a repeat is caught
    however late it lands. With ``within_days`` the state is bounded instead:
    a line is remembered for that many days after it arrived, and a repeat that
    arrives later is emitted again. The clock is the time of arrival, not the
    landing date, so a new line is never too late. Use it only where copies are
    known to arrive within that window.
    """
    if within_days is None:
        return lines.dropDuplicates(lines.columns)
    timed = lines.withColumn("_arrived_at", F.current_timestamp())
    timed = timed.withWatermark("_arrived_at", f"{int(within_days)} days")
    return timed.dropDuplicatesWithinWatermark(lines.columns).drop("_arrived_at")


def start_card_a_dedupe(
    lines: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None, within_days: int | None = None
) -> StreamingQuery:
    return _start(distinct_lines(lines, within_days), "card_a_dedupe", checkpoint, trigger, path=sink_path)


# ------------------------------------------------------------------ wallet totals by transaction day

def wallet_store_day_totals(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Running wallet totals per store and transaction day (late lines on their own day).

    ``mapping`` is the static ingested mapping table; the stream joins its
    first listing per merchant id (NULL matching NULL).
    """
    clean = feeds.wallet_clean(lines).withColumn("txn_day", F.to_date("transaction_at")).where(F.col("txn_day").isNotNull())
    m = feed_mapping(mapping, "wallet").select(F.col("map_key").alias("_mk"), "store")
    mapped = clean.join(m, clean["original_mid"].eqNullSafe(m["_mk"]), "inner").where(F.col("store").isNotNull())
    return mapped.groupBy("store", "txn_day").agg(
        F.sum("amount_ref").cast(MONEY).alias("wallet_amt"), F.count(F.lit(1)).alias("lines")
    )


def start_wallet_store_day_totals(
    lines: DataFrame, mapping: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    return _start(
        wallet_store_day_totals(lines, mapping), "wallet_store_day_totals", checkpoint, trigger,
        foreach_batch=batch_writer(sink_path),
    )


def read_wallet_store_day_totals(spark: SparkSession, sink_path: str) -> DataFrame:
    return latest_per_key(spark, sink_path, WALLET_TOTAL_KEYS, WALLET_TOTAL_DDL)
