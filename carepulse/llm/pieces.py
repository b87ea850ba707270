"""Encoding and decoding with a SentencePiece BPE model, many words at a time.

Texts are cut where no piece of the vocabulary could join the two characters, so the parts, called words here, merge
independently of one another. The new words of a stretch of texts lie in one flat array of symbols. Each round
finds the best-scored pair of every word, merges its occurrences from the left and compacts the array, until no pair
remains. The ids of words are kept for the texts that follow. The result is what the sentencepiece library gives.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Characters of text that are encoded together; a longer text is taken by itself, whole.
STRETCH = 1 << 17
#: Characters of words whose ids are kept; beyond them all are forgotten and worked out anew.
KNOWN = 1 << 22
CODE_POINTS = 0x110000
NEVER = np.iinfo(np.int32).max

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """Merge rules and pieces of one model file.

    A symbol is the id of a piece or, for a character without one, the size of the vocabulary plus its code point.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize(" ﬁ  a ") != f"{SPACE * 2}ﬁ{SPACE * 2}a{SPACE}":
            raise ValueError(f"{path} changes texts before it encodes them; only models that keep them are supported")
        self.size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.known: dict[str, bytes] = {}
        self.known_size = 0
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        hidden = {i for i in range(self.size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        ids = {name: i for i, name in enumerate(names) if i not in hidden}

        self.symbols = np.arange(CODE_POINTS, dtype=np.int32) + self.size
        for name, i in ids.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i
        _, ranks = np.unique([-model.get_score(i) for i in range(self.size)], return_inverse=True)
        self._read_merges(ids, ranks)
        self._read_neighbours(ids, ranks)

        self.shown = [b"" if model.is_control(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        self.shown[model.unk_id()] = " ⁇ ".encode()
        for byte, i in enumerate(self.byte_ids):
            self.shown[i] = bytes([byte])
        self.controls = np.array([model.is_control(i) for i in range(self.size)])
        self.spaced = {i for name, i in ids.items() if name.startswith(SPACE)}

    def _read_merges(self, ids: dict[str, int], ranks: np.ndarray) -> None:
        """Every way to put a piece together from two symbols, and the pieces that can continue a better or equal one."""
        symbol = lambda part: ids.get(part, int(self.symbols[ord(part)]) if len(part) == 1 else None)
        merges, risky = {}, np.zeros(self.size, bool)
        for name, made in ids.items():
            for cut in range(1, len(name)):
                left, right = symbol(name[:cut]), symbol(name[cut:])
                if left is not None and right is not None:
                    merges[left << 21 | right] = made
                    for part in (left, right):
                        if part < self.size and ranks[part] >= ranks[made]:
                            risky[part] = True
        self.keys = np.array([*sorted(merges), np.iinfo(np.int64).max])
        self.made = np.array([*(merges[k] for k in sorted(merges)), 0], np.int32)
        self.ranks = np.append(ranks[self.made[:-1]], NEVER).astype(np.int32)
        self.risky = risky

    def _read_neighbours(self, ids: dict[str, int], ranks: np.ndarray) -> None:
        """Which characters stand side by side in some piece, and after how many spaces a run of them may be cut."""
        inner = sorted({c for name in ids if len(name) > 1 for c in name})
        self.kinds = np.zeros(CODE_POINTS, np.int32)
        self.kinds[[ord(c) for c in inner]] = np.arange(1, len(inner) + 1)
        self.joined = np.zeros((len(inner) + 1, len(inner) + 1), bool)
        for name in ids:
            for a, b in zip(name, name[1:]):
                self.joined[self.kinds[ord(a)], self.kinds[ord(b)]] = True
        runs = {name: ranks[i] for name, i in ids.items() if len(name) > 1 and not name.strip(SPACE)}
        # runs of spaces that all score worst are filled from the left, after every other merge
        worst = set(runs.values()) == {max(ranks[i] for i in ids.values())}
        self.longest_run = max(map(len, runs)) if worst else 0

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of merging each ``left`` with its ``right`` (``NEVER`` if they don't) and the piece that it makes."""
        keys = left.astype(np.int64) << 21 | right
        at = np.searchsorted(self.keys, keys)
        found = self.keys[at] == keys
        return np.where(found, self.ranks[at], NEVER), self.made[at]

    def cuts(self, codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """True where a word begins; ``texts`` are the places where a text begins."""
        kinds = self.kinds[codes]
        begins = np.ones(len(codes), bool)
        begins[1:] = ~self.joined[kinds[:-1], kinds[1:]]
        begins[texts] = True
        if self.longest_run:
            spaces = codes == ord(SPACE)
            since = np.arange(len(codes))
            first = spaces.copy()
            first[1:] &= ~spaces[:-1] | begins[1:]
            since -= np.maximum.accumulate(np.where(first, since, 0))
            begins |= spaces & (since % self.longest_run == 0)
        return begins

    def merge(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of the words that begin at ``starts``, merged to the end: all symbols in order, and each one's word."""
        symbols = self.symbols[codes]
        words = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(codes)))
        done_symbols, done_words = [], []
        ranks, made = self._pair_ranks(symbols, words)
        while len(symbols):
            first = np.flatnonzero(np.diff(words, prepend=-1))
            best = np.minimum.reduceat(ranks, first)
            sizes = np.diff(first, append=len(words))
            live = np.repeat(best < NEVER, sizes)
            if not live.all():
                done_symbols.append(symbols[~live])
                done_words.append(words[~live])
                symbols, words, ranks, made = (x[live] for x in (symbols, words, ranks, made))
                best, sizes = best[best < NEVER], sizes[best < NEVER]
                if not len(symbols):
                    break
            at = self._leftmost(np.flatnonzero(ranks == np.repeat(best, sizes)))
            at = self._undisturbed(at, symbols, words, ranks, made)
            symbols[at] = made[at]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, words, ranks, made, changed = (x[kept] for x in (symbols, words, ranks, made, changed))
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            ranks[again], made[again] = self._pair_ranks(symbols, words, again)
        if not done_words:
            return symbols, words
        symbols, words = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def _pair_ranks(self, symbols: np.ndarray, words: np.ndarray, at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`pairs` of the symbols ``at`` (all by default) with the next of the same word."""
        at = np.arange(len(symbols)) if at is None else at
        after = np.minimum(at + 1, len(symbols) - 1)
        ranks, made = self.pairs(symbols[at], symbols[after])
        return np.where((after > at) & (words[after] == words[at]), ranks, NEVER), made

    @staticmethod
    def _leftmost(at: np.ndarray) -> np.ndarray:
        """Of pairs that overlap in a row, every other one from the first."""
        order = np.arange(len(at))
        begin = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
        return at[(order - begin) % 2 == 0]

    def _undisturbed(self, at: np.ndarray, symbols: np.ndarray, words: np.ndarray, ranks: np.ndarray, made: np.ndarray) -> np.ndarray:
        """``at`` without what follows, in its word, a merge whose piece has a better or equal pair with a neighbour.

        Such a pair comes first when pairs are merged one by one, so the rest has to wait for the next round.
        """
        look = np.flatnonzero(self.risky[made[at]])
        if not len(look):
            return at
        here, last = at[look], len(symbols) - 1
        merged_before = (look > 0) & (at[look - 1] == here - 2)
        before = np.where(merged_before, made[at[look - 1]], symbols[here - 1])
        left, _ = self.pairs(before, made[here])
        left[(here == 0) | (words[here - 1] != words[here])] = NEVER
        after = np.minimum(here + 2, last)
        right, _ = self.pairs(made[here], symbols[after])
        right[(here + 2 > last) | (words[after] != words[here])] = NEVER
        stops = look[np.minimum(left, right) <= ranks[here]]
        if not len(stops):
            return at
        word = words[at]
        stop_words, first = np.unique(word[stops], return_index=True)
        found = np.minimum(np.searchsorted(stop_words, word), len(stop_words) - 1)
        return at[(stop_words[found] != word) | (np.arange(len(at)) <= stops[first][found])]

    def with_bytes(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids instead of symbols: a character without a piece becomes the ids of its bytes."""
        unknown = symbols >= self.size
        if not unknown.any():
            return symbols, words
        codes, which = np.unique(symbols[unknown] - self.size, return_inverse=True)
        spelt = [self.byte_ids[list(chr(c).encode())] for c in codes]
        lengths = np.ones(len(symbols), np.int64)
        lengths[unknown] = np.array([len(s) for s in spelt])[which]
        ids = np.repeat(symbols, lengths)
        ids[np.repeat(unknown, lengths)] = np.concatenate([spelt[w] for w in which])
        return ids, np.repeat(words, lengths)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, with begin and end ids."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        whole = "".join(marked)
        codes = np.frombuffer(whole.encode("utf-32-le"), "<u4")
        ends = np.cumsum([len(t) for t in marked], dtype=np.int64)
        starts = np.flatnonzero(self.cuts(codes, ends[ends < len(codes)])) if whole else ends[:0]
        bounds = [*starts.tolist(), len(codes)]
        words = [whole[a:b] for a, b in zip(bounds, bounds[1:])]
        self._learn([word for word in dict.fromkeys(words) if word not in self.known])
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.begin, self.end))
        upto = [0, *np.searchsorted(starts, ends).tolist()]
        ids = [np.frombuffer(begin + b"".join(map(self.known.__getitem__, words[a:b])) + end, "<u4") for a, b in zip(upto, upto[1:])]
        if self.known_size > KNOWN:
            self.known, self.known_size = {}, 0
        return ids

    def _learn(self, words: list[str]) -> None:
        """Merge ``words`` and keep their ids, as bytes, for the texts that follow."""
        if not words:
            return
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ids, owner = self.with_bytes(*self.merge(codes, np.cumsum(lengths) - lengths))
        data, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        self.known.update(zip(words, (data[a:b] for a, b in zip([0, *ends], ends))))
        self.known_size += len(codes)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for; bytes that are no UTF-8 become replacement characters."""
        control = self.controls[ids]
        parts = np.split(ids, np.flatnonzero(control))  # bytes on two sides of a control id make no character
        text = "".join(b"".join(map(self.shown.__getitem__, part.tolist())).decode(errors="each-byte") for part in parts)
        said = ids[~control]
        return text[1:] if len(said) and said[0] in self.spaced else text


@lru_cache(maxsize=2)
def piece_model(path: str | None = None) -> PieceModel:
    """The model at ``path``; without one, the default model in the folder that ``TOKENIZER_DIR`` names."""
    return PieceModel(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


def stretches(lengths: list[int], most: int = STRETCH) -> Iterator[slice]:
    """Slices of neighbouring texts with about ``most`` characters each."""
    begin = total = 0
    for i, length in enumerate(lengths):
        if total and total + length > most:
            yield slice(begin, i)
            begin, total = i, 0
        total += length
    yield slice(begin, len(lengths))


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (unsigned 32-bit little-endian, with begin and end ids) of whole texts.

    Null and empty texts are the two outer ids alone. Repeated rows and null ids are kept, long texts are encoded whole,
    columns other than ``doc_id`` and ``text`` are left out, and an empty table gives no rows.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = piece_model(model)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in stretches([len(t) for t in texts]):
                ids = pieces.encode(texts[part])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].astype("Int64"), "n_tokens": [len(i) for i in ids], "ids": [i.tobytes() for i in ids]})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, n_tokens long, ids binary")


def decode_pieces(ids: Column, model: str | None = None) -> Column:
    """The text of an ``ids`` column of :func:`encode_pieces`; null for null."""

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        pieces = piece_model(model)
        return column.map(lambda data: pieces.decode(np.frombuffer(data, "<u4")), na_action="ignore")

    return decode(ids)


def piece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text that they decode to."""
    encoded = encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_pieces(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"),
    )
