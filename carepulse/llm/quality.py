"""Quality rules for documents: word and repetition counts, and bands by language for spelling and wording.

Wording is judged by the word pairs that a document shares with others (:mod:`carepulse.llm.wording`); their table grows
with the corpus. Spelling is judged by a character n-gram model with modified Kneser-Ney smoothing. Characters are folded into 64
classes, so a 4-gram is a number below 2**24 and the model cannot outgrow that many entries, whatever the corpus.
Spark counts the 4-grams of all documents; the model keeps, for each order, sorted arrays of the n-grams seen
with their probabilities and back-off weights. A document is rejected if its perplexity lies outside the band of
its language, or its wording is less familiar than the band allows. Bands follow from the quartiles of all documents
that pass the counting rules.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.llm.wording import familiarity

ORDER, CLASSES = 4, 64
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_TYPE = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,log_perplexity:double>"


def _class_table() -> np.ndarray:
    """Class of each code point below 2**16: white space 0, letters a-z 1..26, capitals 27, digits 28,
    common punctuation 29..36, symbols 37..44, other letters 45..62 and the rest 63."""
    table = np.full(1 << 16, 63, np.uint8)
    for code in range(1 << 16):
        char = chr(code)
        if char.isspace():
            table[code] = 0
        elif "a" <= char <= "z":
            table[code] = code - ord("a") + 1
        elif char.isupper():
            table[code] = 27
        elif char.isdigit():
            table[code] = 28
        elif char in ".,!?'-:;":
            table[code] = 29 + ".,!?'-:;".index(char)
        elif char in SYMBOLS.decode():
            table[code] = 37 + SYMBOLS.decode().index(char)
        elif unicodedata.category(char)[0] == "L":
            table[code] = 45 + code % 18
    return table


_CLASSES: list[np.ndarray] = []


def ngram_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The 4-gram that ends at each character of ``texts``, as numbers in base 64, and where each text starts.

    Each text is read after three spaces of its own, and followed by one.
    """
    if not _CLASSES:
        _CLASSES.append(_class_table())
    points = np.frombuffer("".join(f"   {t} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _CLASSES[0][np.minimum(points, (1 << 16) - 1)].astype(np.int32)
    codes = kinds.copy()
    for back in range(1, ORDER):
        codes[back:] += kinds[:-back] << 6 * back
    starts = np.cumsum([0, *(len(t) + ORDER for t in texts)])
    return codes, starts


@dataclass
class CharacterModel:
    """Modified Kneser-Ney n-gram model; ``grams[k]``, ``scores[k]`` and ``backoff[k]`` belong to order k + 1."""

    grams: list[np.ndarray] = field(default_factory=list)
    scores: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fit(cls, grams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """From the distinct ``ORDER``-grams and how often each occurs."""
        order = np.argsort(grams)
        tables = [(grams[order].astype(np.int64), counts[order].astype(np.float64))]
        for k in range(ORDER - 1, 0, -1):  # below the top, an n-gram counts once for each character seen before it
            found, seen = np.unique(tables[0][0] % CLASSES**k, return_counts=True)
            tables.insert(0, (found, seen.astype(np.float64)))
        model = cls()
        lower = lambda codes: np.full(len(codes), 1.0 / CLASSES)
        for found, seen in tables:
            once = [max((seen == n).sum(), 1) for n in (1, 2, 3, 4)]
            share = once[0] / (once[0] + 2 * once[1])
            less = np.clip([n - (n + 1) * share * once[n] / once[n - 1] for n in (1, 2, 3)], 0.05, np.array([1, 2, 3]) * 0.95)
            cut = less[np.minimum(seen, 3).astype(int) - 1]
            contexts, at = np.unique(found // CLASSES, return_inverse=True)
            total = np.bincount(at, seen)
            spare = np.bincount(at, cut) / total
            score = (seen - cut) / total[at] + spare[at] * lower(found)
            model._add(found, score, contexts, spare)
            lower = model.probability
        model.backoff.append(np.ones(len(model.grams[-1]), np.float32))
        return model

    def _add(self, found: np.ndarray, score: np.ndarray, contexts: np.ndarray, spare: np.ndarray) -> None:
        if self.grams:
            weights = np.ones(len(self.grams[-1]), np.float32)
            at, there = _find(self.grams[-1], contexts)
            weights[at[there]] = spare[there]
            self.backoff.append(weights)
        else:
            self.unseen = float(spare[0]) / CLASSES
        self.grams.append(found)
        self.scores.append(score.astype(np.float32))

    def probability(self, codes: np.ndarray, order: int | None = None) -> np.ndarray:
        """Of the last character of each n-gram of ``order`` after the others."""
        order = order or len(self.grams)
        codes = codes % CLASSES**order
        at, there = _find(self.grams[order - 1], codes)
        found = np.where(there, self.scores[order - 1][at], 0.0)
        missing = np.flatnonzero(~there)
        if len(missing):
            if order == 1:
                found[missing] = self.unseen
            else:
                contexts, known = _find(self.grams[order - 2], codes[missing] // CLASSES)
                weight = np.where(known, self.backoff[order - 2][contexts], 1.0)
                found[missing] = weight * self.probability(codes[missing], order - 1)
        return found

    def surprise(self) -> np.ndarray:
        """Minus the log probability of every possible n-gram, for lookup by number."""
        if not hasattr(self, "_surprise"):
            table = np.full(CLASSES, self.unseen, np.float32)
            table[self.grams[0]] = self.scores[0]
            for k in range(1, ORDER):
                spare = np.ones(CLASSES**k, np.float32)
                spare[self.grams[k - 1]] = self.backoff[k - 1]
                table = (spare.reshape(CLASSES, -1, 1) * table.reshape(1, -1, CLASSES)).ravel()
                table[self.grams[k]] = self.scores[k]
            np.log(table, out=table)
            self._surprise = np.negative(table, out=table)
        return self._surprise

    def log_perplexity(self, texts: list[str]) -> np.ndarray:
        codes, starts = ngram_codes(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.surprise()[codes], dtype=np.float64)])
        first = starts[:-1] + ORDER - 1
        return (sums[starts[1:]] - sums[first]) / (starts[1:] - first)


def _find(known: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return at, known[at] == codes


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines equal to an earlier one, and words in repeated 3-word windows."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    blanks = len(data) - len(data.translate(None, SPACES))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        marked = np.zeros(len(words) + 2, bool)
        starts = np.flatnonzero(np.fromiter((often[w] > 1 for w in windows), bool, len(windows)))
        for ahead in range(3):
            marked[starts + ahead] = True
        repeated = int(marked.sum())
    return len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)), repeated


def _batches(texts: pd.Series, characters: int = 1 << 20) -> Iterator[list[str]]:
    """``texts`` in lists of about so many characters, nulls as empty texts."""
    batch, size = [], 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1])
        if size >= characters:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def count_ngrams(docs: DataFrame, symbol_share: float = 0.02) -> DataFrame:
    """``(gram, n)``: how often each character 4-gram occurs in all texts with at most this share of symbols.

    Texts strewn with symbols would otherwise teach the model that symbols are to be expected.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, counts = np.empty(0, np.int32), np.empty(0)
        for batch in batches:
            for texts in _batches(batch["text"]):
                codes, starts = ngram_codes(texts)
                whole = np.ones(len(codes), bool)
                for lead in range(ORDER - 1):
                    whole[starts[:-1] + lead] = False
                kinds = codes % CLASSES
                symbols = np.add.reduceat((kinds >= 37) & (kinds < 45), starts[:-1], dtype=np.int64)
                whole &= np.repeat(symbols <= symbol_share * np.diff(starts), np.diff(starts))
                found, n = np.unique(codes[whole], return_counts=True)
                grams, at = np.unique(np.concatenate([grams, found]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]))
        yield pd.DataFrame({"gram": grams, "n": counts.astype(np.int64)})

    return docs.select("text").mapInPandas(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def fit_model(docs: DataFrame) -> CharacterModel | None:
    """The model of all prose, or of all texts where each is strewn with symbols; none if there is no document."""
    table = count_ngrams(docs).toPandas()
    if table.empty:
        table = count_ngrams(docs, symbol_share=1.0).toPandas()
    return CharacterModel.fit(table["gram"].to_numpy(), table["n"].to_numpy()) if len(table) else None


def _scores(spark: SparkSession, model: CharacterModel | None) -> Column:
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(BASE_TYPE)
    def score(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for batch in _batches(texts, 1 << 18):
            rows += [(*text_counts(t), p) for t, p in zip(batch, shared.value.log_perplexity(batch))]
        return pd.DataFrame(rows, columns=[*COUNTS, "log_perplexity"])

    return score.asNondeterministic()("text")  # else a filter on its result evaluates it once more


def base_failed(min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


def quality_bands(scored: DataFrame, width: float = 3.0) -> DataFrame:
    """Per language the log perplexities ``low`` and ``high`` and the familiarity ``strange``: ``width`` interquartile
    ranges beyond the quartiles of the documents that pass the counting rules. ``spread`` and ``f_spread`` are those distances."""
    quartiles = lambda name: F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.75)), 10_000)
    spread = lambda q: width * F.greatest(F.col(q)[1] - F.col(q)[0], F.lit(0.02))
    return (
        scored.filter(~base_failed())
        .groupBy(F.col("lang").alias("band_lang"))
        .agg(quartiles("log_perplexity").alias("q"), quartiles("familiarity").alias("f"))
        .select(
            "band_lang",
            (F.col("q")[0] - spread("q")).alias("low"),
            (F.col("q")[1] + spread("q")).alias("high"),
            (F.col("f")[0] - spread("f")).alias("strange"),
            spread("q").alias("spread"),
            spread("f").alias("f_spread"),
        )
    )


def _slack(usual_words: int = 50) -> Column:
    """By how many spreads a band is wider for a document of few words: means over n words vary with 1 / sqrt(n)."""
    return F.greatest(F.sqrt(usual_words / F.greatest("n_words", F.lit(1))), F.lit(1.0)) - 1


def _spelling_in_band() -> Column:
    more = _slack() * F.col("spread")
    return F.col("log_perplexity").between(F.col("low") - more, F.col("high") + more)


def _wording_in_band() -> Column:
    return F.col("familiarity") >= F.col("strange") - _slack() * F.col("f_spread")


def _with_familiarity(scored: DataFrame, docs: DataFrame) -> DataFrame:
    return stored(scored.join(familiarity(docs), "text_key", "left"), "quality-wording")


def _text_key() -> Column:
    return F.xxhash64("text", "lang").alias("text_key")


def quality_verdicts(docs: DataFrame, width: float = 3.0) -> DataFrame:
    """Per document ``doc_id``, ``lang``, the counts, ``log_perplexity``, ``familiarity``, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail. Null languages form a language of their own. Repeated rows get
    equal verdicts. Other columns are left out.
    """
    docs = docs.select("doc_id", "lang", "text", _text_key())
    scored = stored(
        docs.withColumn("score", _scores(docs.sparkSession, fit_model(docs))).select("text_key", "doc_id", "lang", "score.*"), "quality-scores"
    )
    scored = _with_familiarity(scored, docs).drop("text_key")
    banded = scored.join(F.broadcast(quality_bands(scored, width)), F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    inside = _spelling_in_band() & _wording_in_band()
    return banded.select(*scored.columns, base_failed().alias("base_failed"), (~base_failed() & F.coalesce(inside, F.lit(True))).alias("kept"))


def reject_low_quality(docs: DataFrame, width: float = 3.0, min_words: int = 50) -> DataFrame:
    """``docs`` without the documents that :func:`quality_verdicts` rejects, or that have fewer than ``min_words`` words.

    With a lower ``min_words``, short documents are judged by their repetitions, spelling and wording alone, within bands that
    are wider the fewer words they have. Languages without any document of usual length have no bands, and keep all others.
    Null and empty texts go. The texts are scored once for the bands and once more to filter them where they are, so that rows without a usable
    doc_id keep their own verdicts. Texts of strange wording are taken out by a join with their hashes, which are few.
    """
    score = _scores(docs.sparkSession, fit_model(docs))
    scored = stored(docs.select(_text_key(), "lang", score.alias("score")).select("text_key", "lang", "score.*"), "quality-scores")
    scored = _with_familiarity(scored, docs.select(_text_key(), "text"))
    bands = F.broadcast(quality_bands(scored, width))
    in_lang = F.col("lang").eqNullSafe(F.col("band_lang"))
    passed = ~base_failed(max(min_words, 1))
    strange = scored.filter(passed).join(bands, in_lang).filter(~_wording_in_band()).select("text_key").distinct()
    judged = docs.select(F.struct(*docs.columns).alias("doc"), _text_key(), "lang", score.alias("score")).select("doc", "text_key", "lang", "score.*")
    kept = judged.filter(passed).join(bands, in_lang, "left").filter(F.coalesce(_spelling_in_band(), F.lit(True)))
    return kept.join(strange, "text_key", "left_anti").select("doc.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    verdicts = quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return verdicts.select("doc_id", *COUNTS, "base_failed", "kept", "lang", "log_perplexity")
