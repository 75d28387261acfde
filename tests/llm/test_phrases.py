"""Phrase mining against a plain count of every phrase."""

import os
import random
import re
from collections import Counter

import pytest

from tillrecon.llm.phrases import collocations, frequent_phrases
from tillrecon.llm.scratch import keep

DDL = "text string, lang string, phrase string, n int"


def count_phrases(rows) -> tuple[Counter, Counter]:
    found, sizes = Counter(), Counter()
    for text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 6):
                found.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    return found, sizes


def best_phrases(rows, threshold: int, most: int) -> set[tuple]:
    found, sizes = count_phrases(rows)
    inside = set()
    for (lang, words), n in found.items():
        if n >= threshold:
            parts = {words[i:j] for i in range(len(words)) for j in range(i + 2, len(words) + 1)} - {words}
            inside |= {(lang, part) for part in parts if n >= found[lang, part]}
    by_lang = {}
    for (lang, words), a in found.items():
        if a < threshold or len(words) == 1 or (lang, words) in inside:
            continue
        parts = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * sizes[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        by_lang.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score)
        for lang, rows in by_lang.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1)
    }


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts of few words, so that phrases of all lengths repeat, some of them only in late texts."""
    draw = random.Random(4)
    common = ["of", "The", "New", "york", "état", "a", "a", "la"]
    rows = []
    for i in range(300):
        words = draw.choices(common + ["late"] * (i > 200), k=draw.randint(0, 60))
        if i % 3 == 0:
            words += ["one", "two\tthree", " four", "five", "six"]
        rows.append(("".join(w + draw.choice([" ", " ", "  ", ". ", "\n"]) for w in words), draw.choice(["en", "fr", None]), "x", i))
    long = " ".join(draw.choices(common, k=20_000))
    return [*rows, rows[0], rows[3], (None, "en", "x", 0), ("", None, None, 1), (" .,! ", "de", "x", 1), (long, "en", "x", 2)]


@pytest.mark.parametrize("shards", [1, 3])
def test_phrases_match_a_plain_count(spark, texts, shards):
    got = {tuple(r) for r in collocations(spark.createDataFrame(texts, DDL), 12, 150, shards).collect()}
    assert got == best_phrases(texts, 12, 150) and len(got) > 200


def test_frequent_phrases_are_complete(spark, texts):
    found, sizes = count_phrases(texts)
    got = {(r.lang, r.phrase): r.n for r in frequent_phrases(spark.createDataFrame(texts, DDL), 30).collect()}
    assert {lang: n for (lang, phrase), n in got.items() if not phrase and n} == {lang: n for lang, n in sizes.items() if n}
    assert {key: n for key, n in got.items() if key[1]} == {(lang, " ".join(words)): n for (lang, words), n in found.items() if n >= 30}


def test_phrases_that_share_slots_are_not_lost(spark, texts, monkeypatch):
    monkeypatch.setattr("tillrecon.llm.phrases.SLOT_BITS", 9)
    got = {tuple(r) for r in collocations(spark.createDataFrame(texts, DDL), 12, 150).collect()}
    assert got == best_phrases(texts, 12, 150)


def test_rare_phrases_are_forgotten_but_no_frequent_one_is(spark, monkeypatch):
    """Made-up texts where some phrases come in the first texts alone and others are spread thinly; a scan hands on few counts."""
    draw = random.Random(5)
    rows = [(" ".join(draw.choices([f"w{min(i, j)}" for j in range(1, 40)], k=60)), "en", "x", i) for i in range(1, 400)]
    handed_on = []

    def watched(df, name):
        kept = keep(df, name)
        handed_on.extend([kept.agg({"n": "min"}).first()[0]] if name == "phrase-counts" else [])
        return kept

    monkeypatch.setattr("tillrecon.llm.phrases.keep", watched)
    assert {tuple(r) for r in collocations(spark.createDataFrame(rows, DDL), 48).collect()} == best_phrases(rows, 48, 2000)
    assert min(n for n in handed_on if n) == 3


def test_no_texts_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], DDL)).count() == 0
    assert collocations(spark.createDataFrame([(None, None, None, None)], DDL)).count() == 0


def test_phrases_of_the_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = [tuple(r) for r in docs.select("text", "lang").collect()]
    assert {tuple(r) for r in collocations(docs, 20).collect()} == best_phrases(rows, 20, 2000)
