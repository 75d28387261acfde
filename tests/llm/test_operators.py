"""The language-model data operators against brute force, on small made-up rows and the small tables."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillrecon.llm import queries
from tillrecon.llm.components import connected_components
from tillrecon.llm.embedding_groups import embedding_groups, in_block_pairs
from tillrecon.llm.fingerprints import POSITION_BITS, fingerprint_edits, winnow
from tillrecon.llm.language_id import Model, identify_languages
from tillrecon.llm.line_dedup import remove_widespread_lines
from tillrecon.llm.mixing import mix_sources, take_mix
from tillrecon.llm.near_duplicates import in_blocks, near_duplicate_groups, signatures, weighted_shingles
from tillrecon.llm.packing import Encoder, pack, pack_documents
from tillrecon.llm.repeated_passages import remove_spans, repeated_spans
from tillrecon.llm.sharding import assign_shards, jump_hash
from tillrecon.llm.url_filter import filter_urls

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, line string, share double"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgéñ", k=draw.randint(2, 8))) for _ in range(n)]


def prose(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, empty and long texts, copies, repeated rows, and columns named like the operators' own."""
    long = prose(1, 30_000)
    near = words(2, 300)
    near[150] = "changed"
    texts = [None, "", "   ", "one", long, long, prose(2, 300), " ".join(near), prose(3, 300), "12 34 !!", "é" * 5000, "la " * 900]
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b"][i % 3], None if t is None else len(t), "x", "y", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, "no id here", None, None, 1, "x", "y", 0.5)], DDL).cache()


@pytest.mark.parametrize("operator", [
    near_duplicate_groups, mix_sources, repeated_spans, lambda d: assign_shards(d, 4), remove_widespread_lines,
    pack_documents, fingerprint_edits, identify_languages,
])
def test_odd_rows_and_empty_tables(odd, operator):
    assert operator(odd).count() >= 1
    assert operator(odd.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, odd, stage):
    out = stage(spark, odd, "")
    if stage is not corpus_pipeline.packed:
        assert out.columns == odd.columns
    assert out.count() >= 1
    assert stage(spark, odd.limit(0), "").count() == 0


def test_near_duplicates(odd):
    group = {r.doc_id: r.group_id for r in near_duplicate_groups(odd).collect()}
    assert group[5] == group[4] == 4 and group[7] == group[6] == 6
    assert all(group[i] == i for i in (0, 1, 2, 3, 8, 9, 10, 11))


def test_blocks_grow_with_the_largest_group_not_with_its_square(spark):
    rows = [(i, 7, "big" if i > 60 else f"g{i % 6}") for i in range(2000)]
    dealt = in_blocks(spark.createDataFrame(rows, "id bigint, band bigint, group string"), "band", 50).collect()
    blocks = {}
    for r in dealt:
        blocks.setdefault(r.block, []).append(r)
    group = {i: g for i, _, g in rows}
    met = {(a.id, b.id) for rows in blocks.values() for a in rows for b in rows if a.id < b.id and a.group != b.group}
    assert met == {(a, b) for a in group for b in group if a < b and group[a] != group[b]}
    assert len(dealt) < 4 * len(rows) and max(map(len, blocks.values())) < 250


def test_signature_agreement_estimates_similarity():
    a = words(5, 400)
    texts = pa.array([" ".join(a), " ".join(a[:300] + words(6, 100))])
    owner, elements, counts = weighted_shingles(texts)
    sets = [set(elements[owner == i]) for i in (0, 1)]
    found = signatures(owner, elements, counts, 2, 4000)
    assert abs((found[0] == found[1]).mean() - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.04


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 260)}}


def test_mix_reaches_targets_and_repeats_itself(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    first, again = (sorted(map(tuple, mix_sources(docs).collect()), key=repr) for _ in range(2))
    assert first == again and len(first) == docs.count()
    taken = {}
    for _, size, source_size, target, copies, words_taken in first:
        assert words_taken == copies * size <= 3 * size and target <= 3 * source_size + 1e-6
        taken.setdefault((source_size, target), []).append(words_taken)
    assert abs(sum(sum(v) for v in taken.values()) / sum(t for _, t in taken) - 1) < 0.05


def test_take_mix_repeats_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "doc_id int, copies string")
    mixed = spark.createDataFrame([(1, 2), (2, 0), (3, 1)], "doc_id int, copies int")
    assert sorted(map(tuple, take_mix(docs, mixed).collect())) == [(1, "a"), (1, "a"), (3, "c")]


def test_repeated_passage_is_found_and_cut(spark):
    passage = prose(9, 60)
    texts = [f"{prose(10 + i, 80)} {passage} {prose(20 + i, 70 + i)}" for i in range(3)] + [prose(40, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = repeated_spans(docs)
    rows = spans.collect()
    assert {r.doc_id for r in rows} == {1, 2} and all(r.kept_in == [0] for r in rows)
    for r in rows:
        assert texts[r.doc_id].encode()[r.start : r.start + r.length].decode() in passage
    cut = {r.doc_id: r.text for r in remove_spans(docs, spans).collect()}
    assert cut[0] == texts[0] and cut[3] == texts[3] and len(cut[1]) < len(texts[1]) - len(passage) / 2


def test_jump_hash_moves_rows_only_to_the_new_shard(odd):
    keys = np.random.default_rng(0).integers(-(1 << 63), (1 << 63) - 1, 20_000)
    before, after = jump_hash(keys, 40), jump_hash(keys, 41)
    assert set(after[before != after]) == {40} and 0.015 < (before != after).mean() < 0.035
    places = {}
    for r in assign_shards(odd, 3).collect():
        places.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_lines_of_many_sites_go_and_copies_stay(spark):
    copy = "\n".join(prose(50 + i, 30) for i in range(3))
    rows = [(i, f"Cookie notice\n{prose(100 + i, 40)}\n\n Cookie notice ", f"s{i}") for i in range(12)]
    rows += [(100 + i, copy, f"s{i}") for i in range(12)] + [(200, "only here\nand here", "s1")]
    out = {r.doc_id: r for r in remove_widespread_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert all(out[i].text == f"{prose(100 + i, 40)}\n" and out[i].lines_removed == 2 for i in range(12))
    assert all(out[i].text == text for i, text, _ in rows[12:])


def test_pages_that_are_mostly_boilerplate_are_cleaned_and_edited_copies_stay(spark):
    # Made-up pages: one short line of their own between long notices, and copies with one line edited in each.
    notice, terms = prose(60, 40), prose(61, 40)
    rows = [(i, f"{notice}\nown {i}\n{terms}", f"s{i % 12}") for i in range(24)]
    copy = [prose(70 + i, 20) for i in range(8)]
    rows += [(100 + i, "\n".join([*copy[: i % 8], f"edit {i}", *copy[i % 8 + 1 :]]), f"s{i % 12}") for i in range(24)]
    out = {r.doc_id: r for r in remove_widespread_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert all(out[i].text == f"own {i}" and out[i].lines_removed == 2 for i in range(24))
    assert all(out[i].text == text for i, text, _ in rows[24:])


def test_headers_and_footers_of_short_pages_go_whole(spark):
    # Made-up pages with more notices than text, and a text copied below the same header on every site.
    head, foot, copied = ([prose(80 + 10 * k + i, 12) for i in range(3)] for k in range(3))
    rows = [(i, "\n".join([*head, f"own {i}", *foot]), f"s{i % 12}") for i in range(60)]
    rows += [(100 + i, "\n".join([*head, *copied]), f"s{i}") for i in range(12)]
    out = {r.doc_id: r for r in remove_widespread_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert all(out[i].text == f"own {i}" and out[i].lines_removed == 6 for i in range(60))
    assert all(out[100 + i].text == "\n".join(copied) for i in range(12))


def test_packing_is_an_exact_round_trip(odd):
    encode = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = sorted(encode(r.text or "").tobytes() for r in odd.collect())
    documents, sequences = {}, {}
    for r in odd.withColumn("doc_id", F.monotonically_increasing_id()).transform(pack_documents).collect():
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        documents.setdefault(r.doc_id, []).append((r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(b"".join(ids for _, ids in sorted(p)) for p in documents.values()) == whole
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0


def test_token_ids_are_those_of_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    encode = Encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    draw = random.Random(2)
    signs = ["a", "b", "é", "漢", "1", "²", "'s", ".", ",", " ", " ", "\n", "\t", "\r", "\x1c", "\x85", "\u2003", "\u200b", "<|endoftext|>"]
    for text in ["", "a  b", "a   b", " a \n b\n\n c ", "it's 12 ok!!  ", "é  ñ", "\t x", prose(3, 500), *("".join(draw.choices(signs, k=draw.randint(1, 14))) for _ in range(5000))]:
        assert encode(text).tolist() == [*whole.encode(text, add_special_tokens=False).ids, 1]


def test_most_documents_are_packed_uncut():
    sizes = np.random.default_rng(1).integers(1, 2048, 3000)
    pieces = list(pack([np.zeros(n, "<u4") for n in sizes]))
    assert len(pieces) < 1.3 * len(sizes)


def test_fingerprints_of_edits(spark):
    texts = {3: prose(1, 200), 5: None, 9: prose(2, 90), 12: prose(1, 200), 14: "é"}
    ids = sorted(texts)
    rows = {r.doc_id: r for r in fingerprint_edits(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    for i, doc in enumerate(ids):
        text, following = texts[doc] or "", texts[ids[(i + 1) % len(ids)]] or ""
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        assert rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[doc].n_chars == len(text)
    assert rows[3].fingerprint == rows[12].fingerprint != rows[9].fingerprint
    assert 0.4 < rows[3].near_edited < 1 and rows[9].near_next == 0


def test_passages_without_spaces_match_wherever_they_start(spark):
    # Made-up text: random Chinese characters.
    draw = random.Random(4)
    signs = lambda n: "".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(n))
    passage = signs(21)
    rows = [(i, signs(40 + i) + passage + signs(30)) for i in range(13)]
    found = spark.createDataFrame(rows, "id int, text string").select(winnow(F.col("text")).alias("marks")).collect()
    hashes = [{m >> POSITION_BITS for m in r.marks} for r in found]
    assert all(hashes[0] & h for h in hashes)


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_a_text_in_two_languages_has_both(spark):
    a, b = (lambda n, s, letters: " ".join("".join(random.Random(s * 9999 + i).choices(letters, k=5)) for i in range(n)) for _ in "ab")
    docs = spark.createDataFrame([("x", a(900, 1, "abcd")), ("y", b(900, 2, "wxyz"))], "lang string, text string")
    model = Model.fit(docs)
    share, chosen, fit = model.proportions(pa.array([a(60, 3, "abcd") + " " + b(40, 4, "wxyz"), a(50, 5, "abcd"), "12"]))
    assert chosen.tolist() == [[True, True], [True, False], [False, False]] and abs(share[0, 0] - 0.6) < 0.05


def test_texts_in_unknown_languages_are_dropped_whatever_their_label(spark):
    # Made-up languages: syllables of their own for each; the third is never labelled.
    def text(seed, syllables):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(syllables, k=3)) for _ in range(60))

    a, b, c = ["ka", "lo", "mi", "ten"], ["sur", "vo", "eld", "ap"], ["zq", "xij", "wug", "fyp"]
    rows = [(i, text(i, a if i % 2 else b), "a" if i % 2 else "b") for i in range(200)]
    rows += [(200, text(200, a), None), (201, text(201, b), None), (202, text(202, c), None), (203, "12 34 !", None), (204, None, "a"), (205, text(205, c), "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()} == set(range(202))


@pytest.mark.parametrize("cell_rows, block_numbers", [(2048, 1 << 21), (40, 8 * 60)])
def test_embedding_links_match_brute_force(spark, monkeypatch, cell_rows, block_numbers):
    monkeypatch.setattr("tillrecon.llm.embedding_groups.CELL_ROWS", cell_rows)
    monkeypatch.setattr("tillrecon.llm.embedding_groups.BLOCK_NUMBERS", block_numbers)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 8))
    points = centres[draw.integers(0, 40, 600)] + draw.normal(size=(600, 8)) * 0.12
    labels = draw.integers(0, 3, 600)
    bad = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (904, points[0].tolist(), None), (905, [], 1)]
    rows = [(i, p.tolist(), int(x)) for i, (p, x) in enumerate(zip(points, labels))] + bad
    out = {r.vec_id: r for r in embedding_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    name = np.arange(600)
    for _ in range(600):
        name = np.minimum(name, np.where(linked, name, 600).min(axis=1))
    assert [out[i].n_links for i in range(600)] == linked.sum(axis=1).tolist()
    assert [out[i].component_id for i in range(600)] == name.tolist()
    assert all(out[i].n_links == 0 and out[i].kept for i, _, _ in bad)


def test_vectors_without_clusters_are_not_copied_for_every_cell(spark, monkeypatch):
    points = np.random.default_rng(5).normal(size=(2000, 64))
    vectors = spark.createDataFrame([(i, "a", 64, p.tolist()) for i, p in enumerate(points)], "id bigint, label string, size int, vector array<double>")
    assert in_block_pairs(vectors).count() == 2000
    monkeypatch.setattr("tillrecon.llm.embedding_groups.BLOCK_NUMBERS", 64 * 900)
    assert in_block_pairs(vectors).count() == 3 * 2000


def test_blocks_reach_aliases_and_allows_go_first(spark):
    canonical = '<link href="{}" rel="canonical">'
    rows = [  # made-up pages
        (1, "http://a.com/x", canonical.format("https://bad.net/x?y=1")), (2, "http://www.A.com/x/#top", None),
        (3, "http://b.com/y", '<meta http-equiv="refresh" content="0; url=http://b.org/fr/y">'), (4, "http://b.com/y", canonical.format("//bad.net/z")),
        (5, "nonsense", ""), (6, None, None), (7, "http://sub.example.net/en/1", None), (8, "http://net/", None), (9, "http://planet/", None),
    ]
    out = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [out[i].verdict for i in range(1, 10)] == ["block", "block", "allow", "allow", "allow", "allow", "allow", "block", "allow"]
    assert [out[i].rule for i in (1, 7, 8, 9)] == [None, "example.net/en/", "net/", None] and (out[2].host, out[2].path) == ("www.a.com", "/x/")
    assert (out[5].host, out[5].path, out[6].host) == ("", "", "")


def test_near_duplicate_query_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sets = {}
    for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect():
        w = re.findall(r"[^ \t-\r]+", r.text or "")
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {r.doc_id: r.group_id for r in queries.near_duplicate_documents(spark, folder).collect()}
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {(a, b) for held in holders.values() if len(held) < 100 for a in held for b in held if a < b}
    for a, b in pairs:
        if len(sets[a] & sets[b]) >= 0.85 * len(sets[a] | sets[b]):
            assert group[a] == group[b]


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    a, b, c = prose(80, 200), prose(81, 200), prose(82, 200)
    rows = [(9, a), (1, a), (9, b), (3, c), (3, c), (3, c + " more"), (4, None), (4, None), (5, None), (None, a)]
    out = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted((r.doc_id, (r.text or "")[:50]) for r in out) == [(1, a[:50]), (3, c[:50]), (4, ""), (5, ""), (9, b[:50])]


def test_copies_that_resemble_only_their_original_are_one_group(spark):
    # Made-up texts: each copy differs from the original in six words, so two copies stay below the threshold.
    original = words(7, 400)
    rows = []
    for i in range(400):
        text, rng = list(original), random.Random(i)
        for at in rng.sample(range(0, 400, 5), 6) if i != 250 else []:
            text[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(text)))
    group = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.group_id for r in group} == {0}


def test_copies_of_a_lost_original_match_brute_force(spark):
    # Made-up texts: copies of one text that is not there itself, edited so that some pairs are just similar enough.
    original, texts = words(8, 300), []
    for i in range(120):
        text = list(original)
        for at in random.Random(i).sample(range(300), 4):
            text[at] = f"edit{i}x{at}"
        texts.append(text)
    sets = [{tuple(t[k : k + 5]) for k in range(296)} for t in texts]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    group = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    linked = np.array([[len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets])
    name = np.arange(120)
    for _ in range(120):
        name = np.where(linked, name, 120).min(axis=1)
    assert 0.02 < linked.mean() < 0.5 and [group[i] for i in range(120)] == name.tolist()
