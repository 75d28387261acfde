"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillrecon.llm import utf8
from tillrecon.llm.components import connected_components
from tillrecon.llm.scratch import keep

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 5 registers: two documents at similarity 0.8 miss each other with probability 7e-5.
BANDS, BAND_ROWS = 24, 5
#: Documents that a task compares with each other: by signature, and by whole text.
SIGNED_BLOCK, TEXT_BLOCK = 1024, 128

_KEY_BITS = np.uint64(40)
_KEY_MASK = np.uint64((1 << 40) - 1)


def weighted_shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 40-bit hash and count of each distinct shingle, sorted by text.

    A text of fewer than ``size`` words has one shingle of all its words; one
    without words has none.
    """
    data, offsets = utf8.flat(texts)
    starts, ends, owner = utf8.words(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = utf8.span_hashes(data, starts, ends)
    total = hashes.copy()
    for j in range(1, size):
        same = owner[j:] == owner[:-j]
        total[:-j][same] += hashes[j:][same] * np.uint64(2 * j * 0x5851F42D4C957F2D + 1 & (1 << 64) - 1)
    last = np.searchsorted(owner, owner, side="right")
    first = np.searchsorted(owner, owner, side="left")
    at = np.arange(len(owner))
    whole = (at + size <= last) | ((at == first) & (last - first < size))
    keys = np.sort((owner[whole].astype(np.uint64) << _KEY_BITS) | (utf8.mix(total[whole]) & _KEY_MASK))
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    counts = np.diff(np.append(new, len(keys)))
    return (keys[new] >> _KEY_BITS).astype(np.int64), keys[new] & _KEY_MASK, counts


def signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, n: int, registers: int) -> np.ndarray:
    """ProbMinHash registers of ``n`` weighted sets.

    Every element is a Poisson process whose rate is its weight; each arrival
    falls on a random register, which keeps the element that came first. An
    element stops once its next arrival is later than the latest register of
    its set. Two sets agree in a register with their probability Jaccard similarity.
    """
    first = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, np.uint64)
    latest = np.full(n, np.inf)
    time, step = np.zeros(len(owner)), 0
    while len(owner):
        step += 1
        draw = utf8.mix(elements + np.uint64(step * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weights
        slot = owner * registers + (utf8.mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = elements[won]
        present = owner[np.concatenate(([True], owner[1:] != owner[:-1]))]
        latest[present] = first.reshape(n, registers)[present].max(axis=1)
        going = time < latest[owner]
        owner, elements, weights, time = owner[going], elements[going], weights[going], time[going]
    return winner.reshape(n, registers)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in utf8.slices(batches, "text"):
        owner, elements, counts = weighted_shingles(batch.column("text"))
        held = np.unique(owner)
        sets = signatures(np.searchsorted(held, owner), elements, counts, len(held), BANDS * BAND_ROWS)
        keys = np.zeros((len(held), BANDS), np.uint64)
        for row in range(BAND_ROWS):
            keys = utf8.mix(keys + sets.reshape(len(held), BANDS, BAND_ROWS)[:, :, row] + np.uint64(1))
        keys = utf8.mix(keys + np.arange(BANDS, dtype=np.uint64))
        lengths = np.zeros(len(batch) + 1, np.int32)
        lengths[held + 1] = BANDS
        bands = pa.ListArray.from_arrays(np.cumsum(lengths, dtype=np.int32), keys.view(np.int64).ravel())
        short = np.full(len(batch), None, object)
        short[held] = [row.tobytes() for row in sets.astype(np.uint8)]
        columns = [batch.column("id"), batch.column("digest"), bands, pa.array(short, pa.binary())]
        yield pa.record_batch(columns, names=["id", "digest", "bands", "registers"])


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Probability Jaccard similarity of two aligned weight vectors.

    For an element of both, one over the sum of max(x'/x, y'/y) over all elements;
    with equal weights this is the plain Jaccard similarity.
    """
    with np.errstate(divide="ignore"):
        ratio = np.where(y > 0, x / np.maximum(y, 1e-300), np.inf)
    order = np.argsort(ratio, kind="stable")
    x, y = x[order], y[order]
    below = np.cumsum(y)  # elements up to here: their share is led by y
    above = x.sum() - np.cumsum(x)
    both = (x > 0) & (y > 0)
    return float((1 / (above[both] / x[both] + below[both] / y[both])).sum())


class Shingles:
    """The weighted shingles of some texts, to compare any two of them exactly."""

    def __init__(self, texts: pd.Series):
        self.owner, self.elements, self.counts = weighted_shingles(pa.array(texts, pa.large_string()))
        self.edges = np.searchsorted(self.owner, np.arange(len(texts) + 1))

    def similarity(self, i: int, j: int) -> float:
        p, q = (slice(self.edges[k], self.edges[k + 1]) for k in (i, j))
        names, place = np.unique(np.concatenate((self.elements[p], self.elements[q])), return_inverse=True)
        cut = p.stop - p.start
        x = np.bincount(place[:cut], self.counts[p], len(names))
        y = np.bincount(place[cut:], self.counts[q], len(names))
        return probability_jaccard(x, y) if len(names) else 0.0

    @cached_property
    def places(self) -> np.ndarray:
        return np.unique(self.elements, return_inverse=True)[1]

    def at_most(self, i: int) -> np.ndarray:
        """What the similarity of text ``i`` to each text can't exceed; the similarity itself where no shingle repeats.

        The sum below an element of both texts takes the larger of two ratios for every
        element. Here it takes the first text's ratio wherever that text has the element.
        """
        mine = slice(self.edges[i], self.edges[i + 1])
        weight = np.zeros(self.places.max(initial=-1) + 1)
        weight[self.places[mine]] = self.counts[mine]
        x, n = weight[self.places], len(self.edges) - 1
        alone = np.bincount(self.owner, self.counts * (x == 0), n)
        both = np.flatnonzero(x)
        owner, x = self.owner[both], x[both]
        return np.bincount(owner, 1 / (weight.sum() / x + alone[owner] / self.counts[both]), n)


@F.pandas_udf(DoubleType())
def shingle_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Exact probability Jaccard similarity of the texts' weighted shingles."""
    out: list[float] = []
    for start in range(0, len(a), 256):
        left, right = a.iloc[start : start + 256], b.iloc[start : start + 256]
        both = Shingles(pd.concat([left, right]))
        out += [both.similarity(i, len(left) + i) for i in range(len(left))]
    return pd.Series(out, dtype="float64")


def agreeing(rows: pd.DataFrame, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows in different groups that could be similar: both places, and in how many registers they agree.

    Where the rows are of two parts, only pairs across them count; others meet elsewhere.

    Registers agree with the chance of the similarity. A pair passes down to four
    standard deviations below, so one in ten thousand similar pairs fails here.
    """
    registers = np.frombuffer(b"".join(rows["registers"]), np.uint8).reshape(len(rows), -1)
    group, part, n = rows["group"].to_numpy(), rows["part"].to_numpy(), registers.shape[1]
    across = len(np.unique(part)) > 1
    least = similarity * n - 4 * np.sqrt(similarity * (1 - similarity) * n)
    found = []
    for start in range(0, len(rows), 64):
        same = (registers[start : start + 64, None] == registers[None, start:]).sum(axis=2, dtype=np.int16)
        near = (same >= least) & (group[start : start + 64, None] != group[None, start:])
        if across:
            near &= part[start : start + 64, None] != part[None, start:]
        i, j = np.nonzero(near)
        found.append(np.stack((i + start, j + start, same[i, j]))[:, i < j])
    return tuple(np.concatenate(found, axis=1))


class _Groups(dict):
    """Groups that merge; each is named by one of its members."""

    def find(self, x: int) -> int:
        while (up := self.get(x, x)) != x:
            self[x] = x = self.get(up, up)
        return x

    def merge(self, x: int, y: int) -> bool:
        """Whether the two were apart."""
        x, y = self.find(x), self.find(y)
        self[x] = y
        return x != y


def _possible(similarity: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links that connect all documents whose signatures may be similar; never more links than documents."""
        joined, ids = _Groups(), rows["id"].to_numpy()
        links = [(ids[i], ids[j]) for i, j, _ in zip(*agreeing(rows, similarity)) if joined.merge(i, j)]
        return pd.DataFrame(links, columns=["id", "lead"])

    return compare


def _similar(similarity: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links that connect all groups with similar texts, likeliest pairs first; pairs connected by then are passed over."""
        i, j, same = agreeing(rows, similarity)
        joined, ids, group = _Groups(), rows["id"].to_numpy(), pd.factorize(rows["group"])[0]
        links, texts = [], Shingles(rows["text"])
        close = np.zeros(len(i), bool)
        for a in np.unique(i):
            close[i == a] = texts.at_most(a)[j[i == a]] >= similarity - 1e-9
        for at in np.argsort(-same, kind="stable"):
            if not close[at]:
                continue
            a, b = i[at], j[at]
            if joined.find(group[a]) != joined.find(group[b]) and texts.similarity(a, b) >= similarity - 1e-9:
                joined.merge(group[a], group[b])
                links.append((ids[a], ids[b]))
        return pd.DataFrame(links, columns=["id", "lead"])

    return compare


def in_blocks(rows: DataFrame, key: str, block: int) -> DataFrame:
    """``rows`` dealt so that any two of one ``key`` in different groups meet in some (``key``, ``block``), each of at most about 2 x ``block`` rows.

    The largest group of a key only meets the others, so its size adds to the work but doesn't multiply it.
    """
    groups = rows.groupBy(key, "group").agg(F.count("*").alias("n"))
    sizes = groups.groupBy(key).agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("n"))
    split = lambda n: F.floor(n / block) + 1
    parts = sizes.select(key, F.col("top.group").alias("largest"), split(F.col("top.n")).alias("inner"), split(F.col("n") - F.col("top.n")).alias("outer"))
    inside, spread = F.col("group") == F.col("largest"), F.xxhash64("id")
    part = F.when(inside, F.col("outer") + F.pmod(spread, F.col("inner"))).otherwise(F.pmod(spread, F.col("outer")))
    others = F.sequence(F.lit(0), F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)
    meets = F.transform(others, lambda other: F.struct(F.least(part, other), F.greatest(part, other)))
    return rows.join(parts, key).withColumn("part", part).withColumn("block", F.explode(meets)).drop("largest", "inner", "outer")


def links_between_groups(members: DataFrame, registers: DataFrame, groups: DataFrame, read: DataFrame, similarity: float) -> DataFrame:
    """``id, lead``: links that connect the groups which hold similar documents of one band.

    ``members`` (``id, band, is_lead``) have met the lead of their band already. What can be
    left are pairs of others in different groups. Their signatures are compared block by
    block; only documents that may have a partner there go on, each with its text, and are
    compared exactly. Blocks give connections, never pairs.
    """
    placed = members.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    other = F.when(~F.col("is_lead"), F.col("group"))
    # Bands with the same members are compared once.
    bands = placed.groupBy("band").agg(
        F.min(other).alias("low"), F.max(other).alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("mark")
    )
    bands = keep(bands.where("low <> high").groupBy("n", "mark").agg(F.min("band").alias("band")).select("band"), "open-bands")
    signed = keep(placed.join(bands, "band").join(registers, "id").select("band", "id", "group", "registers"), "open-members")
    id_type = signed.schema["id"].dataType.simpleString()
    ddl = f"id {id_type}, lead {id_type}"
    possible = in_blocks(signed, "band", SIGNED_BLOCK).groupBy("band", "block").applyInPandas(_possible(similarity), ddl)
    clusters = connected_components(possible, "id", "lead").select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    once = signed.groupBy("id").agg(F.any_value("group").alias("group"), F.any_value("registers").alias("registers"))
    held = keep(clusters.join(once, "id").join(read.hint("merge"), "id"), "open-texts")
    return in_blocks(held, "cluster", TEXT_BLOCK).groupBy("cluster", "block").applyInPandas(_similar(similarity), ddl)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """``doc_id, group_id, kept`` for every row of ``docs``.

    Documents belong together if a chain of pairs links them, each with equal
    texts or a probability Jaccard similarity of at least ``similarity`` over
    shingles of five words, weighted by how often they occur. ``group_id`` is
    the smallest id of the group, and that document is ``kept``.

    Equal texts are folded into one first. Documents that share a band first meet one of
    them, and each such pair is verified on the whole texts. That one shares its bands with
    the most documents: an original that many copies resemble, though they may not resemble
    each other. Groups that still share a band are then compared with each other
    (:func:`links_between_groups`). A null text stands alone; texts without words are alike
    only if equal. Rows that repeat an id share its result. Other columns are not read.
    """
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    digested = read.withColumn("digest", F.unhex(F.sha2("text", 256)))
    id_type = read.schema["id"].dataType.simpleString()
    signed = keep(
        digested.mapInArrow(_band_keys, f"id {id_type}, digest binary, bands array<bigint>, registers binary"), "signatures"
    )
    texts = keep(
        signed.where("digest is not null").groupBy("digest").agg(
            F.min("id").alias("id"), F.any_value("bands").alias("bands"), F.any_value("registers").alias("registers")
        ),
        "distinct-texts",
    )
    banded = texts.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = keep(banded.join(shared, "band"), "bands")
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    leads = members.join(company, "id").groupBy("band").agg(F.min(F.struct(-F.col("company"), "id"))["id"].alias("lead"))
    led = keep(members.join(leads, "band"), "led-bands")
    pairs = keep(led.where("id <> lead").select("id", "lead").distinct(), "pairs")
    wanted = pairs.select("id").unionByName(pairs.select(F.col("lead").alias("id"))).distinct()
    # Whole texts move once, and only those in a pair move on.
    held = keep(read.hint("merge").join(wanted, "id"), "paired-texts")
    met = pairs.join(held, "id").join(held.select(F.col("id").alias("lead"), F.col("text").alias("lead_text")), "lead")
    links = keep(met.where(shingle_similarity("text", "lead_text") >= similarity - 1e-9).select("id", "lead"), "lead-links")
    first = connected_components(links, "id", "lead").withColumnRenamed("node", "id")
    members = led.select("id", "band", (F.col("id") == F.col("lead")).alias("is_lead"))
    more = links_between_groups(members, texts.select("id", "registers"), first, held, similarity)
    groups = connected_components(links.unionByName(more), "id", "lead").withColumnRenamed("node", "id")
    named = keep(
        texts.select("digest", "id").join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("group_id")),
        "groups",
    )
    found = signed.select("id", "digest").join(named, "digest", "left")
    group = F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("group_id"))
    return found.select(F.col("id").alias(id_col), group.alias("group_id"), F.col("id").eqNullSafe(group).alias("kept"))
