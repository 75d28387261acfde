"""Exactly-once sinks for streaming aggregates.

Running aggregates are emitted in ``update`` mode: each micro-batch carries
the new value of every key it touched. :func:`write_batch` stores each batch
under ``batch_id=<n>``; a batch replayed after a restart replaces only its own
partition, so the table never holds a batch twice. :func:`latest_per_key`
reads the current value of every key (its row from the highest batch id).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write_batch


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, batch_id bigint")
    rows = reader.parquet(path)
    cols = [c for c in rows.columns if c != "batch_id"]
    values = [c for c in cols if c not in keys]
    # One aggregate per key, reduced map-side: no per-key sort, and a key touched by many batches stays one row per task.
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in cols])
