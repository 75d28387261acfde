"""Document fingerprints by winnowing, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GRAM_WORDS = 3
WINDOW_GRAMS = 8
#: Takes a word of up to 12 characters whole; in a longer run, the next 12 characters from each place.
PIECES = r"(?=(\S{1,12}))(?:\S{1,12}+(?!\S)|\S)"
#: Bits of a mark that hold the position; the 39 above them hold the hash.
POSITION_BITS = 24
#: Documents between two range bounds, and the most bounds there are.
RANGE_ROWS, MOST_RANGES = 64, 1 << 14


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, not at every use."""
    return F.transform(F.array(value), body)[0]


def winnow(text: Column, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> Column:
    """The marks of a text: one lowest k-gram hash of every window, with its position.

    Grams are ``gram`` words; of equal hashes in a window the rightmost is taken. A run of
    over 12 characters, as in scripts without spaces, counts as all its overlapping pieces
    of 12. Two texts that share a passage of ``gram + window - 1`` words, or of 11 more
    characters than that inside such runs, share a mark. A shorter text has one mark, a text
    without words none. A mark is hash x 2**24 + (2**24 - 1 - position), so the
    lowest mark of a window is its lowest hash at the rightmost position.
    """
    last = (1 << POSITION_BITS) - 1
    hashes = F.transform(F.regexp_extract_all(text, F.lit(PIECES), F.lit(1)), lambda w: F.xxhash64(w))
    mark = lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 64 - 39), POSITION_BITS) + (last - F.pmod(i, F.lit(last + 1)))
    grams = lambda h: F.when(
        F.size(h) >= gram,
        F.transform(F.sequence(F.lit(0), F.size(h) - gram), lambda i: mark(F.xxhash64(*[h[i + j] for j in range(gram)]), i)),
    ).otherwise(F.when(F.size(h) > 0, F.array(mark(F.xxhash64(h), F.lit(0)))).otherwise(F.array().cast("array<bigint>")))
    lowest = lambda g: F.when(
        F.size(g) > window,
        F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(g) - window + 1), lambda i: F.array_min(F.slice(g, i, window)))),
    ).otherwise(F.when(F.size(g) > 0, F.array(F.array_min(g))).otherwise(g))
    return _let(hashes, lambda h: _let(grams(h), lowest))


def as_text(marks: Column) -> Column:
    """Marks as hexadecimal numbers, in the order of the text."""
    return F.array_join(F.transform(marks, lambda m: F.lower(F.hex(m))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of hashes common to two fingerprints, wherever they stand; 1 if both are empty."""
    hashes = lambda marks: F.array_distinct(F.transform(marks, lambda m: F.shiftrightunsigned(m, POSITION_BITS)))
    return _let(
        F.struct(hashes(a).alias("a"), hashes(b).alias("b")),
        lambda s: _let(
            F.size(F.array_intersect(s["a"], s["b"])),
            lambda n: F.coalesce(F.try_divide(n.cast("double"), F.size(s["a"]) + F.size(s["b"]) - n), F.lit(1.0)),
        ),
    )


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row with the next larger id; the last row's next is the first.

    Rows are dealt to ranges of ids that hold about as many rows each. The row that
    opens a range is also sent to the range before it, so every row finds its next in
    its own range and no task sorts more than a few ranges.
    """
    ranges, rows = 1, docs.count()
    while ranges < MOST_RANGES and ranges * RANGE_ROWS < rows:
        ranges *= 2
    points = F.percentile_approx(id_col, [i / ranges for i in range(ranges)], 100 * ranges)
    found = docs.agg(points.alias("at")).first()["at"] or []
    bounds = sorted(set(found))
    steps, size = [], 1
    while size < len(bounds):
        steps, size = [size, *steps], size * 2
    # Binary search in a constant array, which is padded so that a step never leaves it.
    edges = F.split(F.lit(",".join(map(str, [*bounds, *[(1 << 63) - 1] * (size - len(bounds) + 1)]))), ",").cast("array<bigint>")
    place = F.lit(0)
    if steps:
        place = F.aggregate(
            F.array(*map(F.lit, steps)), F.lit(0),
            lambda at, step: F.when(F.element_at(edges, at + step + 1) <= F.col(id_col), at + step).otherwise(at),
        )
    opens = F.element_at(edges, F.col("_range") + 1) == F.col(id_col)
    before = F.pmod(F.col("_range") - 1, F.lit(max(1, len(bounds))))
    guest = lambda range_, is_guest: F.struct(range_.alias("range"), F.lit(is_guest).alias("guest"))
    dealt = docs.withColumn("_range", place).withColumn(
        "_at", F.explode(F.when(opens, F.array(guest(F.col("_range"), False), guest(before, True))).otherwise(F.array(guest(F.col("_range"), False))))
    )
    order = Window.partitionBy("_at.range").orderBy("_at.guest", id_col)
    ahead = dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return ahead.where("not _at.guest").drop("_range", "_at")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the same text with its last quarter replaced by the next document's start.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``; the last two say how alike the text's fingerprint is to
    that of its edited form and to the next document's. A null text is empty.
    Ids order the documents; rows without one can't be placed and are left out, and which of
    several rows with one id comes next is not defined.
    """
    read = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    pairs = with_next(read.withColumn("marks", winnow(F.col("text"))), "doc_id", ["text", "marks"])
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    out = pairs.select("doc_id", n.cast("bigint").alias("n_chars"), "marks", "next_marks", edited.alias("edited"))
    out = out.withColumn("edited_marks", winnow(F.col("edited")))
    return out.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("marks")).alias("fingerprint"), as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )
