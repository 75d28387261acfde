"""Phrases whose words stand together more often than chance, found by dynamic itemset counting.

The texts are dealt into shards that are scanned in a cycle. Single words are counted from
the first scan on; a longer phrase joins as soon as its first and its last words, without one
of them each, have reached the threshold, and is counted for one full cycle from there.
Most phrases are rare: a scan forgets those it met only a few times, and what it may have
forgotten is allowed for when a phrase is judged against the threshold.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillrecon.llm.scratch import keep
from tillrecon.llm.utf8 import flat, mix, runs, slices, span_hashes
from tillrecon.session import fresh_path

LONGEST = 5
SHARDS = 3
#: Slots that remember when a phrase reached the threshold. Phrases that share a slot cost time, never a count.
SLOT_BITS = 24
NEVER = 255
#: Occurrences that a task counts together before it hands them on.
COUNTED_TOGETHER = 4_000_000

_INSIDE, _SPACE, _BREAK = range(3)
_KIND = np.full(256, _INSIDE, np.uint8)
_KIND[[ord(c) for c in " \t"]] = _SPACE
_KIND[[ord(c) for c in ".,;:!?\n\v\f\r"]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)


class Words:
    """The words of a slice of texts: where they lie, a hash of each with its language, and the piece of text it is in."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = flat(batch.column("text"))
        self.data = _LOWER[data]
        kind = _KIND[self.data]
        self.starts, self.ends, self.owner = runs(kind == _INSIDE, offsets)
        self.piece = np.cumsum(kind == _BREAK)[self.starts] + self.owner
        salts = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in set(batch.column("lang").to_pylist())}
        salt = np.array([salts[name] for name in batch.column("lang").to_pylist()], np.uint64)
        self.hashes = mix(span_hashes(self.data, self.starts, self.ends) ^ salt[self.owner])


def slot(phrases: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Where ``phrases`` stand in a table of a power of two slots."""
    return phrases >> np.uint64(65 - len(table).bit_length())


def chains(words: Words, reached: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``length, at, since, phrases`` for each phrase length.

    ``at`` are the words where a phrase begins whose two shorter parts have both reached the
    threshold, ``since`` the scan from which it counts: the one after the later of the two.
    """
    phrases = words.hashes
    seen = reached[slot(phrases, reached)]
    yield 1, np.arange(len(phrases)), np.zeros(len(phrases), np.uint8), phrases
    for length in range(2, LONGEST + 1):
        later = np.maximum(seen[:-1], seen[1:])
        if length == 2:
            later[words.piece[:-1] != words.piece[1:]] = NEVER
        at = np.flatnonzero(later != NEVER)
        joined = mix(phrases[at] * _NEXT_WORD + words.hashes[at + length - 1])
        yield length, at, later[at] + 1, joined
        phrases, seen = np.zeros(len(later), np.uint64), np.full(len(later), NEVER, np.uint8)
        # A slot may have been reached by another phrase before this one was counted at all.
        phrases[at], seen[at] = joined, np.maximum(reached[slot(joined, reached)], later[at])


def _share(spark: SparkSession, reached: np.ndarray) -> Broadcast:
    """The table for all tasks; mostly empty, it is sent packed."""
    return spark.sparkContext.broadcast(zlib.compress(reached, 1))


def _unpack(table: Broadcast) -> np.ndarray:
    return np.frombuffer(zlib.decompress(table.value), np.uint8)


def _group(phrases: np.ndarray, since: np.ndarray, longest: bool) -> np.ndarray:
    """``phrases`` as group and rest: the first 12 bits of a hash, the scan it counts from and whether it is of the longest; then 32 more bits."""
    groups = phrases >> np.uint64(52) << np.uint64(9) | since.astype(np.uint64) << np.uint64(1) | np.uint64(longest)
    return groups << np.uint64(32) | phrases >> np.uint64(20) & np.uint64(0xFFFFFFFF)


def _counted(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row per group of phrases, which takes a third of the room of one row per phrase."""
    phrases, counts = np.unique(np.concatenate(parts), return_counts=True)
    groups = (phrases >> np.uint64(32)).astype(np.int32)
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    edges = pa.array(np.append(starts, len(groups)).astype(np.int32))
    rests, counts = (pa.ListArray.from_arrays(edges, pa.array(c)) for c in (phrases.astype(np.uint32).view(np.int32), counts.astype(np.int32)))
    yield pa.record_batch([pa.array(groups[starts]), rests, counts], names=["group", "rests", "counts"])


def _count_scan(table: Broadcast, scan: int, shards: int):
    """Count the occurrences of every phrase that is in its cycle during this ``scan``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached, parts, waiting = _unpack(table), [], 0
        for batch in slices(batches, "text"):
            for length, _, since, phrases in chains(Words(batch), reached):
                counts = since.astype(int) + shards > scan
                parts.append(_group(phrases[counts], since[counts], length == LONGEST))
                waiting += len(parts[-1])
            if waiting >= COUNTED_TOGETHER:
                yield from _counted(parts)
                parts, waiting = [], 0
        if waiting:
            yield from _counted(parts)

    return run


def _add_up(forgotten: int):
    """Add up the counts of groups that come in order, one after the other, and pass on those above ``forgotten``."""

    def totals(phrases: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(phrases)
        phrases = phrases[order]
        starts = np.flatnonzero(np.diff(phrases, prepend=~phrases[:1]))
        n = np.add.reduceat(counts[order], starts) if len(starts) else counts
        phrases, n = phrases[starts][n > forgotten], n[n > forgotten]
        groups = phrases >> np.uint64(32)
        hashes = groups >> np.uint64(9) << np.uint64(52) | (phrases & np.uint64(0xFFFFFFFF)) << np.uint64(20)
        columns = [groups & np.uint64(1) == 1, (groups >> np.uint64(1) & np.uint64(255)).astype(np.int32), hashes.view(np.int64), n]
        return pa.record_batch([pa.array(c) for c in columns], names=["longest", "since", "phrase", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                group, rests, more = batch.slice(i, 1000).columns
                groups = np.repeat(group.to_numpy().astype(np.uint64), rests.value_lengths().to_numpy())
                phrases = np.concatenate((phrases, groups << np.uint64(32) | rests.flatten().to_numpy().view(np.uint32)))
                counts = np.concatenate((counts, more.flatten().to_numpy()))
                # The last group may go on.
                whole = np.searchsorted(phrases >> np.uint64(32), np.uint64(group[-1].as_py()))
                if whole:
                    yield totals(phrases[:whole], counts[:whole])
                    phrases, counts = phrases[whole:], counts[whole:]
        yield totals(phrases, counts)

    return run


def _reached_slots(totals: DataFrame, slots: int) -> dict[bool, np.ndarray]:
    """Which slots the phrases of ``totals`` fall into, for the longest phrases and for all others; of fixed size."""
    number = F.shiftrightunsigned("phrase", 65 - slots.bit_length()) + 1
    maps = totals.groupBy("longest", F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")
    )
    found = {kind: np.zeros(slots, bool) for kind in (True, False)}
    for row in maps.collect():
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        found[row["longest"]][(row["bucket"] - 1) * len(bits) :][: len(bits)] = bits[:slots]
    return found


def scan_in_cycles(texts: DataFrame, threshold: int, shards: int) -> np.ndarray:
    """The scan at which phrases may have reached ``threshold``, by slot, once every phrase has been counted in all shards.

    ``texts`` has a column ``shard``. Ends when no shorter phrase has reached the threshold during a whole cycle.
    No phrase that reaches it is missed; some that stay up to an eighth below it are taken along.
    """
    reached = np.full(1 << SLOT_BITS, NEVER, np.uint8)
    # Nothing is built on the longest phrases: in the table they would hide shorter ones that reach the threshold later.
    longest = np.zeros(len(reached), bool)
    forgotten = threshold // (8 * shards)
    counts: list[DataFrame] = []
    scan, latest = 0, -1
    while scan <= latest + shards:
        table = _share(texts.sparkSession, reached)
        part = texts.where(F.col("shard") == scan % shards).select("lang", "text")
        found = part.mapInArrow(_count_scan(table, scan, shards), "group int, rests array<int>, counts array<int>")
        found = found.repartition("group").sortWithinPartitions("group")
        found = found.mapInArrow(_add_up(forgotten), "longest boolean, since int, phrase bigint, n bigint")
        counts = [*counts, keep(found, "phrase-counts")][-shards:]
        table.destroy()
        running = reduce(DataFrame.unionByName, counts).where(F.col("since") > scan - shards)
        totals = running.groupBy("longest", "since", "phrase").agg(F.sum("n").alias("n"), F.count("*").alias("scans"))
        most = F.col("n") + (scan + 1 - F.col("since") - F.col("scans")) * forgotten
        slots = _reached_slots(totals.where(most >= threshold), len(reached))
        new = slots[False] & (reached == NEVER)
        if new.any():
            latest = scan
        reached[new] = scan
        longest |= slots[True]
        scan += 1
    reached[longest & (reached == NEVER)] = scan
    return reached


def _spell_out(table: Broadcast):
    """``lang, words, phrase, n``: the phrases found by the scans, as text, and the number of all words as a phrase of none."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = _unpack(table)
        for batch in slices(batches, "text"):
            words, langs = Words(batch), batch.column("lang").to_pylist()
            text = words.data.tobytes()
            rows = [(langs[i], 0, b"", n) for i, n in enumerate(np.bincount(words.owner, minlength=len(langs)).tolist())]
            for length, at, _, phrases in chains(words, reached):
                there = reached[slot(phrases, reached)] != NEVER
                at, phrases = at[there], phrases[there]
                _, first, counts = np.unique(phrases, return_index=True, return_counts=True)
                at = at[first]
                spans = zip(words.owner[at].tolist(), words.starts[at].tolist(), words.ends[at + length - 1].tolist(), counts.tolist())
                rows += [(langs[i], length, b" ".join(text[start:end].split()), n) for i, start, end, n in spans]
            lang, size, phrase, n = zip(*rows)
            yield pa.record_batch(
                [pa.array(lang, pa.string()), pa.array(size, pa.int32()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())],
                names=["lang", "words", "phrase", "n"],
            )

    return run


def frequent_phrases(docs: DataFrame, threshold: int = 100, shards: int = SHARDS, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, words, phrase, n``: phrases of up to five words with at least ``threshold`` occurrences in texts of a language.

    The row of no words holds the number of all words of a language. Counts include
    overlapping occurrences; a phrase doesn't reach over punctuation or a line break.
    The scans decide by hashes which phrases can be frequent; these are then counted by their texts.
    """
    path = fresh_path(docs.sparkSession, "llm", "phrase-shards")
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text <> ''")
    texts.withColumn("shard", F.monotonically_increasing_id() % shards).write.partitionBy("shard").parquet(path)
    texts = docs.sparkSession.read.schema("lang string, text string, shard int").parquet(path)
    table = _share(docs.sparkSession, scan_in_cycles(texts, threshold, shards))
    spelt = texts.select("lang", "text").mapInArrow(_spell_out(table), "lang string, words int, phrase string, n bigint")
    total = spelt.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    found = keep(total.where((F.col("n") >= threshold) | (F.col("words") == 0)), "phrases")
    table.destroy()
    return found


def _words(start: int | Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(
    docs: DataFrame, threshold: int = 100, most: int = 2000, shards: int = SHARDS, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the phrases of each language that hold together best.

    Texts are lower-cased (A to Z) and cut at punctuation and line breaks; words end at spaces and
    tabs. ``a`` counts a phrase of two to five words, ``l`` and ``r`` the two parts of it that its
    words are cut into where they hold together least, ``n`` all words of the language;
    ``score`` is floor(1000 a n / (l r)). A phrase that always stands in one longer phrase is left
    out. ``most`` rows are reported for each language, ties by count and then by phrase.

    A null language is ``und``; null and empty texts have no words; repeated rows count each time.
    """
    counts = frequent_phrases(docs, threshold, shards, text_col, lang_col)
    sizes = keep(counts.where("words = 0").select("lang", F.col("n").alias("all")), "word-totals")
    phrases = counts.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))

    # If a phrase is always in a longer one, it is always in one that is longer by a word.
    ends = F.explode(F.array(_words(1, F.col("words") - 1), _words(2, F.col("words") - 1)))
    longer = phrases.where("words > 2").select("lang", ends.alias("phrase"), "a").distinct()
    own = phrases.join(longer, ["lang", "phrase", "a"], "left_anti")

    cut = own.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cut = cut.withColumn("first", _words(1, F.col("cut"))).withColumn("rest", _words(F.col("cut") + 1, F.col("words")))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = cut.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(sizes, "lang")
    big = lambda name: F.col(name).cast("decimal(19,0)")
    scored = scored.withColumn("above", (big("a") * big("all")).cast("decimal(35,0)") * F.lit(1000)).withColumn("below", big("l") * big("r"))
    worst = scored.groupBy("lang", "phrase", "a", F.col("all").alias("n")).agg(
        F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("worst")
    )
    found = worst.select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")

    # The best of each part of a language first, so that no task sorts a whole language.
    best = "row_number() over (partition by {} order by score desc, a desc, phrase)"
    found = found.withColumn("rank", F.expr(best.format("lang, pmod(xxhash64(phrase), 256)"))).where(F.col("rank") <= most)
    found = found.withColumn("rank", F.expr(best.format("lang")).cast("bigint")).where(F.col("rank") <= most)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
