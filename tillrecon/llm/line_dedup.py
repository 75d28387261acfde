"""Remove boilerplate lines that many sites share, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillrecon.llm.scratch import keep

MIN_SITES = 10
#: Estimates within this share of the threshold are counted exactly.
NEAR = 0.25


def line_keys(text: Column) -> Column:
    """A hash for each line of ``text``, outer white space aside; null for a blank line."""
    trimmed = lambda line: F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.transform(F.split(text, "\n"), lambda line: F.when(trimmed(line) != "", F.xxhash64(trimmed(line))))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES, near: float = NEAR) -> DataFrame:
    """``line`` of those found on at least ``min_sites`` sites, from rows ``line, site``.

    A HyperLogLog sketch for each line counts its sites. Where the estimate is too
    near the threshold to be sure, the sites are counted exactly.
    """
    sketched = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("sites"))
    likely = keep(sketched.where(F.col("sites") >= min_sites * (1 - near)), "spread")
    sure = F.col("sites") > min_sites * (1 + near)
    doubtful = lines.join(likely.where(~sure).select("line"), "line").distinct()
    counted = doubtful.groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites)
    return likely.where(sure).select("line").unionByName(counted.select("line"))


def with_neighbours(lines: DataFrame, spread: DataFrame, most: float) -> DataFrame:
    """``id, at, line, block, shared, before, after`` for each place of a ``spread`` line, from rows ``id, at, line, size``.

    Lines with no other line between them are of one ``block``.

    ``shared`` says that such lines make up more than ``most`` of the document. There the
    neighbours are the lines next to this one; elsewhere they are the nearest lines that are
    not in ``spread``, past the rest of a longer header or footer. Null is the text's edge.
    """
    whole = Window.partitionBy("id")
    down, up = whole.orderBy("at"), whole.orderBy(F.desc("at"))
    found = lines.where("id is not null").join(spread.withColumn("wide", F.lit(True)), "line", "left")
    own = F.when(F.col("wide").isNull(), F.col("line"))
    nearest = lambda order: F.last(own, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    shared = F.sum(F.when(F.col("wide"), F.col("size")).otherwise(0)).over(whole) > most * F.sum("size").over(whole)
    beside = lambda order: F.when(F.col("shared"), F.lag("line").over(order)).otherwise(nearest(order))
    placed = found.withColumn("shared", shared).withColumn("before", beside(down)).withColumn("after", beside(up))
    placed = placed.withColumn("block", F.count(own).over(down.rowsBetween(Window.unboundedPreceding, 0)))
    return placed.where("wide").select("id", "at", "line", "block", "shared", "before", "after")


def lines_in_changing_company(placed: DataFrame) -> DataFrame:
    """``line, changes_before, changes_after`` of those that stand beside ever different lines, as boilerplate does.

    A line of a copied document has the same neighbour in most copies, even if some were
    edited. Boilerplate has, on one side at least, no neighbour that makes up half of them.
    A side that is nearly always the text's edge says nothing.
    """
    sides = F.explode(F.array(*[F.struct(F.lit(c).alias("side"), F.col(c).alias("beside")) for c in ("before", "after")]))
    counted = placed.select("line", sides.alias("_")).groupBy("line", "_.side", "_.beside").agg(F.count("*").alias("n"))
    inner = F.when(F.col("beside").isNotNull(), F.col("n"))
    by_side = counted.groupBy("line", "side").agg(F.sum("n").alias("places"), F.sum(inner).alias("inner"), F.max(inner).alias("top"))
    changing = by_side.where("inner * 4 >= places and top * 2 < inner")
    return changing.groupBy("line").agg(*[F.bool_or(F.col("side") == c).alias(f"changes_{c}") for c in ("before", "after")])


def boilerplate_places(placed: DataFrame, changing: DataFrame) -> DataFrame:
    """The places of lines to cut: all in documents with enough text of their own, in others those that the company gives away.

    The last line of a header has changing text below it, and the lines above it go with it;
    so do the lines below the first one of a footer.
    """
    found = placed.join(changing, "line", "left")
    before, after = (F.coalesce(f"changes_{c}", F.lit(False)) for c in ("before", "after"))
    block = Window.partitionBy("id", "block").orderBy("at")
    header = F.max(after & ~before).over(block.rowsBetween(0, Window.unboundedFollowing))
    footer = F.max(before & ~after).over(block.rowsBetween(Window.unboundedPreceding, 0))
    return found.withColumn("cut", ~F.col("shared") | before | after | header | footer).where("cut")


def remove_widespread_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, most: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
) -> DataFrame:
    """``docs`` with the lines that stand on at least ``min_sites`` sites taken out of the text, and ``lines_removed``.

    A document of which such lines make up more than ``most`` of the characters may be a
    copy of another document. It loses only those that stand beside different lines from
    page to page, with the rest of their header or footer; the lines of a copied text stay,
    for a step that compares documents. Blank lines and null texts stay, and a null site counts
    as none. Rows that share an id are judged as one page, and rows without an id stay as they
    are. All rows and columns are kept, but for a column ``lines_removed``, which is replaced; ``n_chars``, if there, is brought up to date where the text changes.
    """
    id_, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    sized = F.arrays_zip(line_keys(text).alias("line"), F.transform(F.split(text, "\n"), F.length).alias("size"))
    hashed = docs.select(id_.alias("id"), F.col(f"`{site_col}`").alias("site"), F.posexplode(sized).alias("at", "_"))
    lines = keep(hashed.select("id", "site", "at", "_.line", "_.size").where("line is not null"), "lines")
    spread = keep(widespread_lines(lines.select("line", "site"), min_sites), "boilerplate")
    placed = keep(with_neighbours(lines.drop("site"), spread, most), "placed")
    changing = keep(lines_in_changing_company(placed), "changing")
    marked = keep(boilerplate_places(placed, changing).groupBy("id").agg(F.collect_set("line").alias("_spread_lines")), "marked")

    kept = F.filter(
        F.arrays_zip(F.split(text, "\n").alias("line"), line_keys(text).alias("key")),
        lambda x: ~F.coalesce(F.array_contains("_spread_lines", x["key"]), F.lit(False)),
    )
    joined = docs.hint("merge").join(marked.withColumnRenamed("id", "_spread_id"), id_ == F.col("_spread_id"), "left")
    cut = joined.withColumn("_kept", F.when(F.col("_spread_lines").isNotNull(), kept["line"]))
    cut = cut.withColumn("_text", F.array_join("_kept", "\n"))
    change = F.col("_kept").isNotNull()
    columns = {text_col: F.when(change, F.col("_text")).otherwise(text)}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(change, F.length("_text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    removed = F.when(change, F.size(F.split(text, "\n")) - F.size("_kept")).otherwise(0).alias("lines_removed")
    return cut.select(*[columns.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns if c != "lines_removed"], removed)
