"""Stable shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillrecon.llm.scratch import keep


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard 0 to ``shards`` - 1 of each 64-bit key.

    A key jumps ahead through the shard counts at which it would have moved, and
    rests at the last one below ``shards``. With one more shard, it stays or moves there.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    going, after = np.arange(len(state)), np.zeros(len(state), np.int64)
    while len(going):
        shard[going] = after
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[going] >> np.uint64(33)).astype(np.float64) + 1
        after = ((after + 1) * (float(1 << 31) / draw)).astype(np.int64)
        going, after = going[after < shards], after[after < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of each key; null is a key like any other."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", block: int = 512) -> DataFrame:
    """Place every row of ``docs`` on a shard by its key alone.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: the bytes
    a record takes (UTF-8 text plus 16), the text's checksum (0 without text), the
    shard, the row's place in it from 0 without gaps, and the shard it would have
    with one more. A null text has no bytes; null keys share a shard; rows that
    repeat a key get places of their own.

    Places are numbered in blocks of about ``block`` rows and each block is moved
    past those before it, so no task sorts a whole shard.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = keep(
        docs.select(
            F.col(key).alias("key"),
            (F.octet_length(body) + F.lit(16)).cast("bigint").alias("size"),
            F.crc32(body).alias("text_crc32"),
            shard_of(F.col(key), shards).alias("shard"),
            shard_of(F.col(key), shards + 1).alias("grown_shard"),
        ),
        "shards",
    )
    blocks = max(1, placed.count() // (shards * block))
    # The text's checksum spreads rows that repeat one key.
    rows = placed.withColumn("block", F.pmod(F.xxhash64("key", "text_crc32", "size"), F.lit(blocks)))
    counts = rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "text_crc32", "size"))
    return rows.withColumn("place", inside).join(starts, ["shard", "block"]).select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("start") + F.col("place") - 1).cast("bigint").alias("slot"), "grown_shard",
    )


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write ``docs`` with one folder ``shard=N`` for each shard."""
    docs.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)
