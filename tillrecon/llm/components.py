"""Connected components of a graph given as links between two nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrecon.llm.scratch import keep


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node in ``links``; a component is named by its smallest node.

    Each round moves every node to the lowest of itself and its neighbours, in an
    order drawn anew by hashing, and merges nodes that moved to the same place.
    That halves a chain on average, and a star of any size takes two or three
    rounds. Aggregates are partial before the shuffle and joins read written
    tables on both sides, so a node with very many links is split over tasks.
    Links with a null end, or from a node to itself, join nothing.
    """
    edges = keep(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b"), "links")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        seed = F.lit(len(moves))
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(c, seed).alias("h"), F.col(c).alias("n"))
        lowest = ends.groupBy("a").agg(F.min(rank("b")).alias("m"))
        moves.append(keep(lowest.select(F.col("a").alias("node"), F.least("m", rank("a"))["n"].alias("to")), "moves"))
        left, right = (moves[-1].select(F.col("node").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        moved = edges.join(left, "a").join(right, "b").where("to_a <> to_b")
        edges = keep(
            moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links"
        )
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    at = moves[0]
    for move in moves[1:]:
        step = move.select(F.col("node").alias("to"), F.col("to").alias("next"))
        at = at.join(step, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    at = keep(at, "places")
    names = keep(at.groupBy("to").agg(F.min("node").alias("component")), "names")
    return at.join(names, "to").select("node", "component")
