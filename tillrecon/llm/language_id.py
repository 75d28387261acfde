"""Languages of a text as a mixture, estimated from n-gram likelihoods."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillrecon.llm import utf8

UNDETERMINED = "und"
#: Hash buckets of three-byte grams; with the number of languages, this bounds the model.
BUCKETS = 1 << 15
ROUNDS = 10
#: Log-likelihood that each further language must gain, times the log of the number of words.
PENALTY = 3.0
#: How far the log-likelihood of a text's letters may lie below that of nearly all labelled texts.
MARGIN = 2.0


def _letters(data: np.ndarray) -> np.ndarray:
    """Lower-case bytes of letters; everything else is a space. Bytes of non-ASCII characters count as letters."""
    out = data.copy()
    upper = (data >= 65) & (data <= 90)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    out[upper] += 32
    out[(out < 97) | ((out > 122) & (out < 128))] = 32
    return out


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Gram bucket of each letter byte (with the two before it in its word); start, end and text of each word."""
    data, offsets = utf8.flat(texts)
    low = _letters(data)
    starts, ends, owner = utf8.runs(low != 32, offsets)
    back1 = np.concatenate(([32], low[:-1])).astype(np.uint32)[: len(low)]
    back2 = np.concatenate(([32, 32], low[:-2])).astype(np.uint32)[: len(low)]
    back1[starts] = back2[starts] = 32
    second = (starts + 1)[starts + 1 < ends]
    back2[second] = 32
    mixed = (low.astype(np.uint32) | back1 << 8 | back2 << 16) * np.uint32(0x9E3779B1)
    return (mixed >> np.uint32(17)).astype(np.int64), starts, ends, owner


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, np.ndarray] = {}
    for batch in utf8.slices(batches, "text"):
        grams, starts, ends, owner = _grams(batch.column("text"))
        codes = batch.column("lang").dictionary_encode()
        inside = np.repeat(codes.indices.to_numpy()[owner], ends - starts)
        used = grams[_inside(starts, ends, len(grams))]
        table = np.bincount(inside * BUCKETS + used, minlength=len(codes.dictionary) * BUCKETS)
        for name, counts in zip(codes.dictionary.to_pylist(), table.reshape(-1, BUCKETS)):
            seen[name] = seen[name] + counts if name in seen else counts
    for name, counts in seen.items():
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(counts[at])], names=["lang", "gram", "n"])


def _inside(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """True inside the spans."""
    change = np.zeros(n + 1, np.int8)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


class Model:
    """Log-probabilities of grams in each language."""

    def __init__(self, languages: list[str], logs: np.ndarray):
        self.languages, self.logs = languages, logs

    @classmethod
    def fit(cls, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
        """Count the grams of all labelled texts; the counts that reach the driver are languages x buckets at most."""
        read = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and text is not null")
        rows = read.mapInArrow(_counts, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
        languages = sorted(rows["lang"].unique())
        table = np.full((len(languages), BUCKETS), 0.5)
        np.add.at(table, (rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64), rows["gram"].to_numpy()), rows["n"].to_numpy())
        return cls(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))

    def proportions(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Share of each language in each text, which languages the text is judged to hold, and its mean log-likelihood a letter in these.

        Every word comes from one language, with the likelihood of its grams there.
        Expectation-maximisation finds the shares. Fewer languages are preferred unless
        more explain the words better by the penalty; sets of more than one are tried
        only where all languages together would beat the best single one.
        """
        grams, starts, ends, owner = _grams(texts)
        n, kinds = len(texts), len(self.languages)
        share, chosen, fit = np.zeros((n, kinds)), np.zeros((n, kinds), bool), np.zeros(n)
        if not len(starts) or not kinds:
            return share, chosen, fit
        likely = np.stack([np.add.reduceat(np.where(_inside(starts, ends, len(grams)), logs[grams], 0), starts) for logs in self.logs], axis=1)
        first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        held, words = owner[first], np.diff(np.append(first, len(owner)))
        best = likely.max(axis=1, keepdims=True)
        ratio = np.exp(likely - best)
        single = np.add.reduceat(likely, first, axis=0, dtype=np.float64)
        base = np.add.reduceat(best[:, 0], first, dtype=np.float64)
        price = PENALTY * np.log(words + 1)

        def mixture(rows: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Shares and log-likelihood of some texts with only the allowed languages."""
            if len(rows) == len(held):
                r, edge, at = ratio, first, np.repeat(np.arange(len(rows)), words)
            else:
                pick = np.zeros(len(held), bool)
                pick[rows] = True
                r = ratio[np.repeat(pick, words)]
                edge, at = np.cumsum(words[rows]) - words[rows], np.repeat(np.arange(len(rows)), words[rows])
            p = (allowed / allowed.sum(axis=1, keepdims=True)).astype(np.float32)
            for _ in range(ROUNDS):
                part = r * p[at]
                total = np.maximum(part.sum(axis=1, keepdims=True), np.float32(1e-30))
                p = np.add.reduceat(part / total, edge, axis=0) / words[rows][:, None]
            total = np.maximum((r * p[at]).sum(axis=1), np.float32(1e-30))
            return p, base[rows] + np.add.reduceat(np.log(total), edge, dtype=np.float64)

        everything = np.arange(len(held))
        shares, reached = mixture(everything, np.ones((len(held), kinds)))
        sets = np.zeros((len(held), kinds), bool)
        sets[everything, single.argmax(axis=1)] = True
        score = single.max(axis=1) - price
        rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
        for size in range(2, kinds + 1):
            rows = np.flatnonzero(reached - size * price > score)  # no set of this size can do better than all languages
            if not len(rows):
                break
            allowed = rank[rows] < size
            part, gained = mixture(rows, allowed)
            better = gained - size * price[rows] > score[rows]
            score[rows[better]] = (gained - size * price[rows])[better]
            sets[rows[better]], shares[rows[better]] = allowed[better], part[better]
        share[held], chosen[held] = shares, sets
        fit[held] = (score + price * sets.sum(axis=1)) / np.add.reduceat(ends - starts, first)
        return share, chosen, fit

    def predict(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``doc_id, lang_pred, score, languages`` for every row of ``docs``, from the text alone.

        ``languages`` are those the text is judged to hold, ``lang_pred`` the one with the
        largest share of words and ``score`` that share. A text that is null or has no
        letter is ``und`` with score 0 and no languages, as is every text if nothing was learned.
        """
        id_type = docs.schema[id_col].dataType.simpleString()
        model = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in utf8.slices(batches, "text"):
                share, chosen, _ = model.proportions(batch.column("text"))
                found = np.where(chosen, share, -1)
                top = found.argmax(axis=1) if len(model.languages) else np.zeros(len(batch), np.int64)
                known = chosen.any(axis=1)
                plain = pc.match_substring_regex(batch.column("text"), "[A-Za-z]").to_numpy(zero_copy_only=False)
                for i in np.flatnonzero(known & ~plain.astype(bool)).tolist():
                    known[i] = any(map(str.isalpha, batch.column("text")[i].as_py()))
                names = [model.languages[t] if k else UNDETERMINED for t, k in zip(top, known)]
                score = np.where(known, np.clip(found.max(axis=1, initial=0), 0, 1), 0.0)
                sets = [[model.languages[j] for j in np.flatnonzero(row)] if k else [] for row, k in zip(chosen, known)]
                yield pa.record_batch(
                    [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(sets, pa.list_(pa.string()))],
                    names=["doc_id", "lang_pred", "score", "languages"],
                )

        read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        return read.mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double, languages array<string>")


def held_out(id_: Column) -> Column:
    """True for the fifth of ids that no model learns from."""
    return F.coalesce(F.crc32(id_.cast("string")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled ``docs`` that are not held out, then predict all: ``doc_id, held_out, lang_pred, score``, and ``languages``."""
    found = Model.fit(docs.where(~held_out(F.col("doc_id")))).predict(docs)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")


def in_known_languages(docs: DataFrame, margin: float = MARGIN, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without texts in none of the languages that the labelled ones teach.

    Every text is judged by its letters, whatever its label: it goes if they are less likely, by
    ``margin``, than those of nearly all labelled texts that the model didn't learn from, each in
    the mixture of languages found for it. Null texts and texts without letters go too. Where no
    labelled text is held out, there is nothing to compare with and all others stay. Rows that
    repeat an id are judged by their own texts.
    """
    model = Model.fit(docs.where(~held_out(F.col(id_col))), text_col, lang_col)

    @F.arrow_udf("double")
    def fit(texts: pa.Array) -> pa.Array:
        parts = utf8.slices(iter([pa.record_batch([texts], names=["text"])]), "text")
        return pa.array(np.concatenate([np.zeros(0), *(model.proportions(part.column("text"))[2] for part in parts)]))

    lettered = docs.where(F.col(text_col).rlike(r"\p{L}"))
    known = lettered.where(F.col(lang_col).isNotNull() & held_out(F.col(id_col))).select(fit(F.col(text_col)).alias("fit"))
    usual = known.agg(F.percentile_approx("fit", 0.001, 10_000)).first()[0]
    return lettered if usual is None else lettered.where(fit(F.col(text_col)) >= usual - margin)
