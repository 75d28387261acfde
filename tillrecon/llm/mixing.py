"""Mix sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillrecon.llm.scratch import keep
from tillrecon.llm.utf8 import mix

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
#: Documents that one task of the reduction tree rounds at each level, on average.
NODE_ROWS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from one row (``source, source_size``) for each source.

    Sources in code point order, null last, take the ``weights`` in turn and share
    the total size by them. No target exceeds ``most`` times its source's size;
    what it would have had beyond goes to the others by weight, until none exceeds it.
    """
    # One row a source: the directory of sources, not the documents.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = keep(sizes.withColumn("weight", turn), "sources")
    limit = F.col("source_size") * F.lit(float(most))
    level, full = 0.0, -1
    while True:
        # Targets are weight x level below the limit; raising the level can only fill more sources.
        capped = limit <= F.col("weight") * F.lit(level)
        row = weighed.agg(
            F.count_if(capped).alias("full"), F.sum("source_size").alias("total"),
            F.sum(F.when(capped, limit)).alias("held"), F.sum(F.when(~capped, F.col("weight"))).alias("open"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (float(row["total"]) - (row["held"] or 0.0)) / row["open"]
    return weighed.select("source", "source_size", F.least(limit, F.col("weight") * F.lit(level)).alias("target"))


def round_pairs(sizes: np.ndarray, shares: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Pivotal rounding of ``shares`` in (0, 1) until at most one is left between 0 and 1.

    The one in hand meets the next: words move from one to the other, in a random
    direction that keeps both expectations, until one is taken or left out. The
    words taken together stay the same.
    """
    out, hand = shares.copy(), 0
    for i in range(1, len(out)):
        up = min((1 - out[hand]) * sizes[hand], out[i] * sizes[i])
        down = min(out[hand] * sizes[hand], (1 - out[i]) * sizes[i])
        move = up if seed[i] * (up + down) < down else -down
        a, b = out[hand] + move / sizes[hand], out[i] - move / sizes[i]
        out[hand], out[i] = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (a, b))
        if 0 < out[i] < 1:
            hand = i
    return out


def round_rest(sizes: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Round the last shares from the largest document down, each to the side that leaves the words taken nearest to their sum."""
    out, owed = shares.copy(), 0.0
    for i in np.argsort(-sizes, kind="stable"):
        want = owed + shares[i] * sizes[i]
        out[i] = float(want > sizes[i] / 2)
        owed = want - out[i] * sizes[i]
    return out


def _node(level: int, root: bool):
    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        draw = mix(rows["key"].to_numpy(np.int64).view(np.uint64) + np.uint64(level))
        order = np.lexsort((rows["size"], draw))
        rows, draw = rows.iloc[order].copy(), draw[order]
        sizes, shares = rows["size"].to_numpy(np.float64), rows["share"].to_numpy(np.float64)
        chance = (mix(draw) >> np.uint64(11)).astype(np.float64) / (1 << 53)
        rows["share"] = round_rest(sizes, shares) if root else round_pairs(sizes, shares, chance)
        return rows

    return reduce


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MAX_REPEATS,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each row of ``docs``: ``doc_id, size, source_size, target, copies, taken``.

    ``size`` is the number of words (0 for a null text), ``target`` the words its
    source should give (:func:`source_targets`) and ``taken`` is copies x size.
    All documents of a source share one fractional number of copies; its whole part
    is taken, and the rest is rounded by pairs of documents of like size.

    The rounding is a tree: tasks reduce blocks of a source's documents, what stays
    between 0 and 1 (at most one for each doubling of size in a block) goes up, and
    the root settles the few that are left, so the words taken miss the target by less
    than one of the source's small documents where it has any. Draws come from ids
    and texts, so reruns agree. Null sources are one source; empty documents are taken once.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    sized = keep(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
            F.regexp_count(body, F.lit(WORD)).cast("bigint").alias("size"), F.xxhash64(id_col, body).alias("key"),
        ),
        "sizes",
    )
    targets = keep(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", sized["source"], "size", "source_size", "target", "key",
        F.when(F.col("size") > 0, F.floor(rate)).otherwise(1).cast("bigint").alias("whole"),
        F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0).alias("share"),
    )
    open_ = (F.col("share") > 0) & (F.col("share") < 1)
    rows = keep(rows, "shares")
    done, rest = [rows.where(~open_)], rows.where(open_)
    level, blocks = 0, -(-sized.count() // NODE_ROWS)
    while True:
        root = blocks <= 1 and level > 0
        place = [F.col("source")] if root else [
            F.col("source"), F.floor(F.log2("size")), F.pmod(F.xxhash64("key", F.lit(level)), F.lit(max(1, blocks)))
        ]
        rest = keep(rest.groupBy(*place).applyInPandas(_node(level, root), rows.schema), "rounded")
        if root:
            break
        done.append(rest.where(~open_))
        rest, level, blocks = rest.where(open_), level + 1, blocks // 64
    for part in done:
        rest = rest.unionByName(part)
    copies = (F.col("whole") + F.col("share").cast("bigint")).alias("copies")
    return rest.select("doc_id", "size", "source_size", "target", copies).withColumn("taken", F.col("copies") * F.col("size"))


def take_mix(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` (``doc_id, copies``) takes it; rows that repeat an id share its number."""
    number = mixed.groupBy(F.col("doc_id").alias("_mix_id")).agg(F.max("copies").alias("_mix_copies"))
    joined = docs.hint("merge").join(number, F.col(id_col).eqNullSafe(F.col("_mix_id"))).where("_mix_copies > 0")
    return joined.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies")))).select(*[F.col(f"`{c}`") for c in docs.columns])
