"""Near-duplicate vectors: blocks of them, compared by spherical k-means cells."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrecon.llm.components import connected_components
from tillrecon.llm.scratch import keep

COSINE = 0.98
#: The cells are fitted on about this many vectors, whatever the size of the table.
SAMPLE = 8192
CELL_ROWS, MOST_CELLS = 2048, 1024
#: Numbers in the vectors of a block; a task holds two blocks.
BLOCK_NUMBERS = 1 << 21
#: Vectors that a task compares with a block at once.
AT_ONCE = 256


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_cells(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres by spherical k-means, from a fixed random start."""
    points = unit(vectors.astype(np.float64))
    centres = points[np.random.default_rng(0).permutation(len(points))[:cells]]
    for _ in range(rounds):
        cell = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, points)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def cells_of(points: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell nearest to each unit vector, and a mask of all cells that could hold a partner's nearest.

    Unit vectors with at least that cosine are at most d = sqrt(2 - 2 cosine) apart, so
    their lead of one centre over another differs by d times the centres' distance at most.
    """
    near = points @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    reach = np.sqrt(2 - 2 * cosine) * apart[home] + 1e-9
    return home, near[np.arange(len(points)), home][:, None] - near <= reach


def in_block_pairs(vectors: DataFrame) -> DataFrame:
    """Each of ``vectors`` (id, label, size, vector) once for every block of its label, its own included.

    The vectors of a label are dealt into ``block``s that fill a task's memory, so a vector has few
    copies however its neighbours lie. Rows equal in ``low`` and ``high`` hold two blocks, or one.
    """
    spot = ["label", "size"]
    blocks = vectors.groupBy(*spot).agg((F.floor(F.count("*") * F.first("size") / BLOCK_NUMBERS) + 1).alias("blocks"))
    dealt = vectors.join(blocks, spot).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    paired = dealt.select(*spot, "id", "vector", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return paired.select(*spot, "id", "vector", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _spread(others: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For both sides of a table of links the smallest of ``others`` that each is connected with through it."""
    top, name = np.iinfo(np.int64).max, others
    while True:
        low = np.where(linked, name, top).min(axis=1)
        again = np.minimum(name, np.where(linked, low[:, None], top).min(axis=0))
        if (again == name).all():
            return low, name
        name = again


def compare(rows: pd.DataFrame, centres: np.ndarray, cosine: float) -> pd.DataFrame:
    """Links between the two blocks in ``rows``, or within the one.

    Each row has a number of links to add to a vector, and a vector that it is connected
    with; these are enough to connect all that are linked here.
    """
    ids, block = rows["id"].to_numpy(), rows["block"].to_numpy()
    points = unit(np.stack(rows["vector"].to_numpy()).astype(np.float64))
    within = rows["low"].iloc[0] == rows["high"].iloc[0]
    parts = [cells_of(points[i : i + AT_ONCE], centres, cosine) for i in range(0, len(points), AT_ONCE)]
    home, present = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    mine, other = block == rows["low"].iloc[0], block == rows["high"].iloc[0]
    found = [(np.zeros(0, np.int64),) * 3]
    for cell in np.unique(home[mine]):
        here, there = np.flatnonzero(mine & (home == cell)), np.flatnonzero(other & present[:, cell])
        partners = points[there].T
        for i in range(0, len(here), AT_ONCE):
            a, b = here[i : i + AT_ONCE], there
            linked = points[a] @ partners >= cosine
            across = linked.any(axis=0)
            b, linked = ids[b[across]], linked[:, across]
            linked &= ids[a][:, None] != b
            some, across = linked.any(axis=1), linked.any(axis=0)
            if some.any():
                a, b, linked = ids[a[some]], b[across], linked[some][:, across]
                low, name = _spread(b, linked)
                found += [(a, linked.sum(axis=1), low), (b, linked.sum(axis=0) * (not within), name)]
    return pd.DataFrame(dict(zip(("id", "links", "to"), map(np.concatenate, zip(*found)))))


def embedding_groups(
    vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors with the same label and length are linked if their cosine, in double
    precision, is at least ``cosine``. ``n_links`` counts direct links,
    ``component_id`` is the smallest id that links lead to and ``kept`` marks it.

    Any two blocks of a label meet in one task. Cells come from spherical k-means on a
    bounded sample. A vector is compared in its own cell with all that lie there or could
    have a partner there, so no link is lost at a border. Blocks give counts and
    connections, never pairs. Vectors that are null or zero, that hold null or
    non-finite numbers, or that have no label link with nothing, and neither do rows
    that repeat an id with each other.
    """
    v = F.col(vector_col)
    norm = F.aggregate(v, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    read = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.size(v).alias("size"), v.alias("vector"), (finite & (norm > 0)).alias("usable"),
    )
    valid = read.where("usable and id is not null and label is not null").drop("usable")

    total = valid.count()
    hashed = F.pmod(F.xxhash64("id"), F.lit(max(1, total)))
    sample = valid.where(hashed < SAMPLE).select("size", "vector").toPandas()
    cells = min(MOST_CELLS, -(-total // CELL_ROWS))
    centres = {int(size): fit_cells(np.stack(rows["vector"].to_numpy()), cells) for size, rows in sample.groupby("size")}

    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = key[1]
        return compare(rows, centres.get(size, np.zeros((1, size))), cosine)

    pairs = in_block_pairs(valid).groupBy("label", "size", "low", "high")
    found = keep(pairs.applyInPandas(links, "id bigint, links bigint, to bigint"), "links")

    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found, "id", "to").withColumnRenamed("node", "id")
    known = counts.join(groups, "id", "left")
    out = vectors.select(F.col(id_col).alias("vec_id")).join(known.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
