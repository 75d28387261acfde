"""Pack tokenised documents into fixed windows with next to no padding."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillrecon.llm.utf8 import slices

WINDOW = 2048
END_OF_DOCUMENT = 1
#: Tokens that a task packs together; bounds its memory.
BLOCK_TOKENS = 4_000_000
#: Lengths that combinations of three are made of.
COMMON_LENGTHS = 256

#: How the vocabulary splits text before merging bytes, but for white space before a word; see :class:`Encoder`.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
END_OF_TEXT = "<|endoftext|>"
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class Encoder:
    """Token ids of whole texts, the closing one included.

    The last of several white space characters belongs to the word behind them. Texts are cut
    there first: a pattern that looks ahead for such places takes about twice as long. The
    end-of-text mark is one token, and no word.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {END_OF_TEXT: len(ranks)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.cut = re.compile(f"[{_SPACE}](?=[{_SPACE}](?!{re.escape(END_OF_TEXT)})[^{_SPACE}])")

    def __call__(self, text: str) -> np.ndarray:
        edges = [0, *(m.end() for m in self.cut.finditer(text)), len(text)]
        parts = [self.encoding.encode_to_numpy(text[a:b], allowed_special="all") for a, b in zip(edges, edges[1:])]
        return np.concatenate((*parts, [END_OF_DOCUMENT]), dtype="<u4", casting="unsafe")


@lru_cache(maxsize=1)
def encoder(ranks_file: str) -> Encoder:
    return Encoder(ranks_file)


def combinations(lengths: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Rows of three lengths (0: none) that fill the window, from two lengths or from three of which two are common."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    low = lengths[lengths * 2 <= window]
    low = low[there[window - low]]
    pairs = np.stack((low, window - low, np.zeros_like(low)), axis=1)
    common = np.sort(lengths[np.argsort(-counts, kind="stable")[:COMMON_LENGTHS]])
    a, b = (common[i] for i in np.triu_indices(len(common)))
    rest = window - a - b
    fits = (rest > 0) & there[np.maximum(rest, 0)]
    return np.unique(np.concatenate((pairs, np.sort(np.stack((a, b, rest), axis=1)[fits], axis=1))), axis=0)


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Non-negative least squares: how often each pattern should repeat so that together they use up the histogram."""
    part = (patterns > 0).astype(np.float64)
    use = lambda x: np.bincount(patterns.ravel(), (part * x[:, None]).ravel(), len(histogram))
    gain = lambda h: (h[patterns] * part).sum(axis=1)
    x = np.ones(len(patterns))
    wanted = gain(histogram.astype(np.float64))
    for _ in range(rounds):  # multiplicative steps keep every count non-negative
        x *= wanted / np.maximum(gain(use(x)), 1e-12)
    return x


def plan_windows(tails: np.ndarray, window: int = WINDOW) -> tuple[list[list[int]], list[int]]:
    """Groups of documents whose lengths fill a window exactly, and the documents left over, longest first."""
    histogram = np.bincount(tails, minlength=window + 1)
    lengths = np.flatnonzero(histogram)
    waiting = {n: np.flatnonzero(tails == n).tolist() for n in lengths.tolist()}
    groups: list[list[int]] = []
    patterns = combinations(lengths, histogram[lengths], window) if len(lengths) else np.zeros((0, 3), np.int64)
    if len(patterns):
        counts = repeat_counts(patterns, histogram)
        for i in np.argsort(-counts, kind="stable").tolist():
            parts = [n for n in patterns[i].tolist() if n]
            times = min(len(waiting[n]) // parts.count(n) for n in parts)
            for _ in range(min(times, max(1, round(counts[i])) if counts[i] > 0.05 else 0)):
                groups.append([waiting[n].pop() for n in parts])
    return groups, [i for n in sorted(waiting, reverse=True) for i in waiting[n]]


def pack(documents: list[np.ndarray], window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """``document, start, length, sequence, offset`` of every piece.

    Long documents fill windows of their own; what is left of each is combined to
    full windows, and the rest is laid end to end and cut at window edges. The last
    tokens go to sequences whose lengths are powers of two, which need no padding.
    """
    sequence = 0
    tails = np.array([len(d) % window for d in documents], np.int64)
    for i, d in enumerate(documents):
        for start in range(0, len(d) - window + 1, window):
            yield i, start, window, sequence, 0
            sequence += 1
    short = np.flatnonzero(tails)
    groups, rest = plan_windows(tails[short], window)
    at = lambda i: (i, len(documents[i]) - int(tails[i]))
    for group in groups:
        offset = 0
        for i in short[group].tolist():
            yield *at(i), int(tails[i]), sequence, offset
            offset += int(tails[i])
        sequence += 1
    left = int(tails[short[rest]].sum()) if rest else 0
    room = lambda: min(window, 1 << (left.bit_length() - 1)) if left else 0
    size, offset = room(), 0
    for i in short[rest].tolist():
        document, start = at(i)
        while start < len(documents[i]):
            length = min(len(documents[i]) - start, size - offset)
            yield document, start, length, sequence, offset
            start, offset, left = start + length, offset + length, left - length
            if offset == size:
                size, offset, sequence = room(), 0, sequence + 1


def _pieces(ranks_file: str, window: int):
    def blocks(batches: Iterable[pa.RecordBatch], encode: Encoder):
        keys, documents, tokens = [], [], 0
        for batch in slices(batches, "text"):
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                keys.append(key)
                documents.append(encode(text or ""))
                tokens += len(documents[-1])
                if tokens >= BLOCK_TOKENS:
                    yield keys, documents
                    keys, documents, tokens = [], [], 0
        if keys:
            yield keys, documents

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
        for keys, documents in blocks(batches, encoder(ranks_file)):
            placed = list(pack(documents, window))
            for at in range(0, len(placed), 10_000):
                part = placed[at : at + 10_000]
                ids = [documents[i][start : start + length].tobytes() for i, start, length, _, _ in part]
                i, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*part))
                columns = [
                    pa.array([keys[k] for k in i], pa.int64()), start, length, [zlib.crc32(x) for x in ids],
                    [len(documents[k]) for k in i], sequence + first, offset, ids,
                ]
                yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)
            first += 1 + max(sequence for _, _, _, sequence, _ in placed)

    return run


def pack_documents(
    docs: DataFrame, ranks_file: str | None = None, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise every row of ``docs`` and pack it into sequences of at most ``window`` tokens.

    One row for each piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, ids``. A document is its token ids and a closing 1; a null
    text is empty, so the closing id alone. ``start`` counts the document's tokens
    before the piece, ``offset`` the sequence's; ``ids`` are little-endian 32-bit ids
    and ``ids_crc32`` their checksum. Rows that repeat an id are packed each on its own.

    ``ranks_file`` is the byte-pair vocabulary, by default ``byte_bpe_50k.tiktoken`` in
    ``$TOKENIZER_DIR``. Tasks pack what they read in blocks of bounded size, so no
    text is shuffled and a lost task is simply run again.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    read = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return read.mapInArrow(
        _pieces(ranks_file, window),
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary",
    )
