"""Passages that repeat across documents, found by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from tillrecon.llm import utf8
from tillrecon.llm.scratch import keep

#: A cut needs one rolling hash in this many, and none in the bytes just before it.
CUT_RATE, CUT_GAP = 24, 8
#: Longer chunks, as in a word said over and over, are cut further.
LONG_CHUNK = 96
#: Repeated chunks in a row count from this length on; shorter ones are stock phrases.
MIN_BYTES = 64

_GEAR = (utf8.mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_WINDOW = 32


def chunk_edges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks begin and end, every text's own edges included.

    The gear hash of a byte is twice that of the byte before plus a random number for
    its value, so 32 bits remember 32 bytes. Cuts depend on those and the few bytes
    before them alone: after an insertion they are soon where they were.
    """
    gear = _GEAR[data]
    for reach in (1, 2, 4, 8, 16):  # each step doubles the bytes that the hash covers
        gear[reach:] += gear[:-reach] << np.uint32(reach)
    gear[:-1][(data[1:] & 0xC0) == 0x80] = np.iinfo(np.uint32).max  # never inside a character
    hit = gear < np.uint32((1 << 32) // CUT_RATE)
    recent = np.cumsum(np.concatenate((np.zeros(CUT_GAP + 1, np.int32), hit)))
    hit &= recent[CUT_GAP : CUT_GAP + len(hit)] == recent[: len(hit)]
    cuts = np.flatnonzero(hit) + 1
    cuts = cuts[cuts < len(data)]
    cuts = cuts[cuts - offsets[np.searchsorted(offsets, cuts, side="right") - 1] >= _WINDOW]
    edges = np.union1d(cuts, offsets)
    more = []
    for i in np.flatnonzero(np.diff(edges) > LONG_CHUNK).tolist():
        at, end = int(edges[i]), int(edges[i + 1])
        while end - at > LONG_CHUNK:  # at the lowest hash ahead, which falls in step with text that repeats itself
            at += _WINDOW + int(gear[at + _WINDOW : at + 3 * _WINDOW].argmin()) + 1
            more.append(at)
    return np.union1d(edges, np.array(more, np.int64))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in utf8.slices(batches, "text"):
        data, offsets = utf8.flat(batch.column("text"))
        edges = chunk_edges(data, offsets)
        starts, ends = edges[:-1], edges[1:]
        owner = np.searchsorted(offsets, starts, side="right") - 1
        digests = utf8.span_hashes(data, starts, ends).view(np.int64)
        columns = [
            batch.column("id").take(pa.array(owner)), pa.array((starts - offsets[owner]).astype(np.int32)),
            pa.array((ends - starts).astype(np.int32)), pa.array(digests),
        ]
        yield pa.record_batch(columns, names=["id", "start", "length", "digest"])


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, length, kept_in`` for every passage that an earlier document holds too.

    Texts are cut into chunks of some 30 bytes where their content says so. A chunk
    stays in the document with the smallest id that has it and repeats in all others;
    repeated chunks in a row make a span, which counts from ``min_bytes`` on. ``start``
    and ``length`` are bytes of the UTF-8 text, at whole characters; ``kept_in`` lists
    the documents that keep the parts. A passage of fifty words is found wherever it
    stands, short of some 30 bytes at either end. Repeats inside one document stay, null
    and empty texts have no spans, and rows without an id are left out.
    """
    read = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null and text <> ''")
    chunks = read.mapInArrow(_chunks, "id bigint, start int, length int, digest bigint")
    owners = chunks.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    owners = keep(owners.select("digest", "first"), "shared-chunks")
    repeats = chunks.join(owners, "digest").where("id > first").select("id", "start", "length", "first")
    order = Window.partitionBy("id").orderBy("start")
    breaks = F.coalesce((F.lag(F.col("start") + F.col("length")).over(order) < F.col("start")).cast("int"), F.lit(1))
    runs = repeats.distinct().withColumn("break", breaks).withColumn("run", F.sum("break").over(order))
    spans = runs.groupBy("id", "run").agg(
        F.min("start").alias("start"), F.sum("length").cast("int").alias("length"), F.sort_array(F.collect_set("first")).alias("kept_in")
    )
    return spans.where(F.col("length") >= min_bytes).select(F.col("id").alias("doc_id"), "start", "length", "kept_in")


@F.pandas_udf(StringType())
def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, cuts in zip(texts, spans):
        data, at, parts = text.encode(), 0, []
        for cut in sorted((c["start"], c["length"]) for c in cuts):
            parts.append(data[at : cut[0]])
            at = cut[0] + cut[1]
        out.append(b"".join([*parts, data[at:]]).decode())
    return pd.Series(out)


def remove_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the spans of :func:`repeated_spans` cut out of the texts; all rows and columns stay."""
    cuts = spans.groupBy(F.col("doc_id").alias("_cut_id")).agg(F.collect_list(F.struct("start", "length")).alias("_cuts"))
    joined = docs.join(cuts, F.col(id_col) == F.col("_cut_id"), "left")
    text = F.when(F.col("_cuts").isNull(), F.col(text_col)).otherwise(_without(F.coalesce(text_col, F.lit("")), F.coalesce("_cuts", F.array())))
    return joined.select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
