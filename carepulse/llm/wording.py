"""How familiar a document's wording is: how often its pairs of neighbouring words occur in other documents.

Pairs are counted over the whole corpus, however many there are. Every batch of documents sends its pairs as sorted arrays
of hashes, cut into parts by hash; each part is counted in a task of its own, which returns what its pairs add to each
document. The number of parts follows the size of the corpus. Beside its part a pair keeps 32 bits of its hash, so about
one pair in a thousand is taken for another.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text for each part, and those after which a batch is sent.
PART_CHARS, BATCH_CHARS = 16 << 20, 6 << 20
#: A pair that other documents hold this often is as familiar as can be.
FAMILIAR = 50
#: In place of a document: occurrences that only count for others.
NOBODY = (1 << 16) - 1
ENTRY = np.dtype([("gap", "<u4"), ("doc", "<u2"), ("n", "<u2")])


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Per code point below 2**16: 0 parts words, 1 is part of a word, 2 is a word of its own, as in scripts without spaces."""
    table = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(1 << 16)], np.uint8)
    for low, high in ((0x0E00, 0x0F00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x2E80, 0xAC00), (0xF900, 0xFB00)):
        table[low:high] *= 2
    table[-1] = 2  # stands for all beyond
    return table


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def word_pairs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pairs of neighbouring words, whatever their case, and the index of the text each is in."""
    texts = [t.lower() for t in texts]
    points = np.frombuffer("".join(f"{t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[np.minimum(points, (1 << 16) - 1)]
    before = np.r_[np.uint8(0), kinds[:-1]]
    starts = np.flatnonzero((kinds == 2) | (kinds == 1) & (before != 1))
    if len(starts) < 2:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    # A word's hash is a polynomial of its characters: the difference of two prefix sums, moved back to its start.
    base = 0xD1342543DE82EF95
    powers = np.multiply.accumulate(np.full(len(points), base, np.uint64))
    sums = np.cumsum(np.where(kinds > 0, _mixed(points.astype(np.uint64) + np.uint64(1)) * powers, np.uint64(0)), dtype=np.uint64)
    back = np.multiply.accumulate(np.full(len(points), pow(base, -1, 1 << 64), np.uint64))[starts]
    ahead = np.r_[starts[1:], len(points)] - 1
    words = _mixed((sums[ahead] - np.where(starts > 0, sums[starts - 1], np.uint64(0))) * back)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    same = text[1:] == text[:-1]
    return _mixed(words[:-1] * np.uint64(3) + words[1:])[same], text[1:][same]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal values starts."""
    return np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)]) if len(columns[0]) else np.empty(0, int)


def _gain(others: np.ndarray) -> np.ndarray:
    return np.log1p(2.0 * np.minimum(others, FAMILIAR))


def batch_parts(pairs: np.ndarray, docs: np.ndarray, n_docs: int, parts: int) -> tuple[np.ndarray, Iterator[tuple[int, bytes]]]:
    """What a batch knows of its documents' familiarity by itself, and what it sends to each part.

    Pairs that are familiar from the batch alone are sent as one count, so that no part gathers all documents.
    """
    order = np.argsort(pairs, kind="stable")
    pairs, docs = pairs[order], docs[order]
    at = _runs(pairs, docs)
    n = np.minimum(np.diff(np.r_[at, len(pairs)]), NOBODY)
    pairs, docs = pairs[at], docs[at]
    first = _runs(pairs)
    group = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(pairs)]))
    others = np.bincount(group, n, len(first))[group] - n
    known = others >= FAMILIAR
    sums = np.bincount(docs[known], n[known] * _gain(others[known]), n_docs)
    counted = np.bincount(group[known], n[known], len(first))
    common = np.flatnonzero(counted)
    pairs = np.r_[pairs[~known], pairs[first[common]]]
    docs = np.r_[docs[~known], np.full(len(common), NOBODY)]
    n = np.r_[n[~known], np.minimum(counted[common], NOBODY)]
    part, rest = (pairs >> np.uint64(32)) % np.uint64(parts), pairs & np.uint64(0xFFFFFFFF)
    order = np.lexsort((rest, part))
    part, rest, docs, n = part[order], rest[order], docs[order], n[order]

    def sent() -> Iterator[tuple[int, bytes]]:
        at = _runs(part)
        for low, high in zip(at, np.r_[at[1:], len(part)]):
            entries = np.empty(high - low, ENTRY)
            entries["gap"], entries["doc"], entries["n"] = np.diff(rest[low:high], prepend=np.uint64(0)), docs[low:high], n[low:high]
            yield int(part[low]), entries.view(np.uint8).reshape(-1, ENTRY.itemsize).T.tobytes()  # byte by byte, which compresses

    return sums, sent()


def weigh_part(blocks: pd.DataFrame) -> pd.DataFrame:
    """What the pairs of one part add to the familiarity of the documents of each batch."""
    if blocks["part"].iloc[0] < 0:
        return blocks[["batch", "keys", "data"]]
    entries = [np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(ENTRY.itemsize, -1).T).view(ENTRY).ravel() for b in blocks["data"]]
    pairs = np.concatenate([np.cumsum(e["gap"], dtype=np.uint32) for e in entries])
    n = np.concatenate([e["n"] for e in entries]).astype(np.int64)
    order = np.argsort(pairs)
    at = _runs(pairs[order])
    others = np.empty(len(n), np.int64)
    others[order] = np.repeat(np.add.reduceat(n[order], at), np.diff(np.r_[at, len(n)]))
    gain = n * _gain(others - n)
    sums, low = [], 0
    for e in entries:
        own = e["doc"] != NOBODY
        sums.append(np.bincount(e["doc"][own], gain[low : low + len(e)][own]).astype("<f4").tobytes())
        low += len(e)
    return pd.DataFrame({"batch": blocks["batch"], "keys": None, "data": sums})


def _document_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """The documents of one batch with the sums of all parts."""
    head = rows["keys"].notna()
    keys = np.frombuffer(rows["keys"][head].iloc[0], [("key", "<i8"), ("n", "<i8")])
    total = np.zeros(len(keys))
    for data in rows["data"]:
        sums = np.frombuffer(data, "<f4")
        total[: len(sums)] += sums
    return pd.DataFrame({"text_key": keys["key"], "familiarity": total / np.maximum(keys["n"], 1)})


def familiarity(docs: DataFrame) -> DataFrame:
    """``docs(text_key, text)`` as ``(text_key, familiarity)``, one row for each key.

    ``familiarity`` is the mean over a text's word pairs of log(1 + 2 n), with n the pair's occurrences in other documents, at
    most ``FAMILIAR``; 0 for a text without pairs.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-chars // PART_CHARS))

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = TaskContext.get().partitionId() << 32
        keys, found, size, piece, piece_size = [], [], 0, [], 0

        def read() -> None:
            pairs, texts = word_pairs(piece)
            found.append((pairs, texts + len(keys) - len(piece)))

        def packed() -> pd.DataFrame:
            pairs, texts = (np.concatenate(c) for c in zip(*found))
            sums, sent = batch_parts(pairs, texts, len(keys), parts)
            head = np.empty(len(keys), [("key", "<i8"), ("n", "<i8")])
            head["key"], head["n"] = keys, np.bincount(texts, minlength=len(keys))
            rows = [(batch, -1 - batch, head.tobytes(), sums.astype("<f4").tobytes()), *((batch, p, None, data) for p, data in sent)]
            return pd.DataFrame(rows, columns=["batch", "part", "keys", "data"])

        for frame in frames:
            for key, text in zip(frame["text_key"], frame["text"]):
                keys.append(key)
                piece.append(text or "")
                piece_size += len(piece[-1])
                full = size + piece_size >= BATCH_CHARS or len(keys) == NOBODY
                if piece_size >= 1 << 19 or full:
                    read()
                    size, piece, piece_size = size + piece_size, [], 0
                if full:
                    yield packed()
                    batch, keys, found, size = batch + 1, [], [], 0
        if piece:
            read()
        if keys:
            yield packed()

    blocks = docs.select("text_key", "text").mapInPandas(send, "batch long, part long, keys binary, data binary")
    weighed = blocks.groupBy("part").applyInPandas(weigh_part, "batch long, keys binary, data binary")
    sums = weighed.groupBy("batch").applyInPandas(_document_sums, "text_key long, familiarity double")
    return sums.groupBy("text_key").agg(F.max("familiarity").alias("familiarity"))
