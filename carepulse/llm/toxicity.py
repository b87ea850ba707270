"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is read as passages of 128 bytes. A passage is the average of the embeddings of its byte n-grams, so a
misspelling that was never seen shares most of its vectors with the word it comes from. Embeddings and softmax are
trained together in numpy on a bounded sample of labelled documents. Labels hold for whole documents, so training
alternates between picking the passages that speak most for a toxic document and learning from them. A document
scores as its most toxic passage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS, DIMENSIONS, WINDOW = 17, 4, 128
LENGTHS = (3, 4, 5)
PAD = 1 << BITS
_BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def subwords(text: str) -> np.ndarray:
    """Buckets of the n-grams that start at each byte of the lower-cased text, one row for each n-gram length.

    What repeats within a passage's length has the empty bucket, so that repeating a harmless word adds nothing.
    """
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass").translate(_BLANKS) + b"     ", np.uint8).astype(np.uint32)
    n = len(data) - LENGTHS[-1]
    found, rolled = [], np.zeros(n, np.uint32)
    for at in range(LENGTHS[-1]):
        rolled = (rolled + data[at : at + n] + np.uint32(1)) * np.uint32(0x9E3779B1)
        rolled ^= rolled >> np.uint32(15)
        if at + 1 in LENGTHS:
            found.append((rolled * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS))
    order = np.argsort(found[-1], kind="stable")
    again = (np.diff(found[-1][order]) == 0) & (np.diff(order) < WINDOW)
    buckets = np.stack(found)
    buckets[:, order[1:][again]] = PAD
    return buckets


@dataclass
class ToxicityModel:
    """What each bucket adds to the log odds of a passage, and the line from the top passage to a probability."""

    evidence: np.ndarray
    slope: float
    intercept: float

    def passages(self, buckets: np.ndarray) -> np.ndarray:
        """Evidence of each passage of a text; one that is shorter than a passage has one."""
        sums = np.concatenate([[0.0], np.cumsum(self.evidence[buckets].sum(0), dtype=np.float64)])
        width = min(WINDOW, len(sums) - 1)
        return (sums[width:] - sums[:-width]) / (WINDOW * len(LENGTHS))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.passages(subwords(text or "")).max() + self.intercept, -30, 30))))


def _windows(buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The passages of a text from ``starts`` on, padded to full length."""
    padded = np.pad(buckets, ((0, 0), (0, WINDOW)), constant_values=PAD)
    at = starts[:, None] + np.arange(WINDOW)
    return padded[:, at].transpose(1, 0, 2).reshape(len(starts), -1).astype(np.int32)


class _Trainer:
    def __init__(self, seed: int) -> None:
        self.random = np.random.default_rng(seed)
        self.embeddings = self.random.uniform(-0.5, 0.5, (PAD + 1, DIMENSIONS)).astype(np.float32)
        self.embeddings[PAD] = 0
        self.softmax = self.random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)
        self.squares = [np.full_like(x, 1e-8) for x in (self.embeddings, self.softmax, self.bias)]

    def step(self, passages: np.ndarray, labels: np.ndarray, rate: float = 0.3) -> None:
        width = passages.shape[1]
        mean = self.embeddings[passages].mean(1)
        logits = mean @ self.softmax + self.bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = odds / odds.sum(1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = error @ self.softmax.T / width
        flat = passages.ravel()
        spread = np.stack([np.bincount(flat, np.repeat(back[:, d], width), PAD + 1) for d in range(DIMENSIONS)], 1)
        spread[PAD] = 0
        for value, gradient, squares in zip((self.embeddings, self.softmax, self.bias), (spread, mean.T @ error, error.sum(0)), self.squares):
            squares += gradient**2
            value -= rate * gradient / np.sqrt(squares)

    def model(self) -> ToxicityModel:
        return ToxicityModel((self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float32), 1.0, 0.0)


def train(texts: Sequence[str], labels: Sequence[int], seed: int = 5, rounds: int = 10, steps: int = 40, batch: int = 192) -> ToxicityModel:
    """Fit embeddings and softmax to ``texts`` with labels 0 and 1; one class alone gives its label to all texts.

    A quarter of the texts is kept for the line from evidence to probability.
    """
    labels = np.asarray(labels, int)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(PAD + 1, np.float32), 0.0, 10.0 if labels.any() else -10.0)
    trainer = _Trainer(seed)
    buckets = [subwords(t or "") for t in texts]
    for turn in range(rounds):
        model, inputs, targets = trainer.model(), [], []
        for i, (found, label) in enumerate(zip(buckets, labels)):
            if i % 4 == 3:
                continue
            last = max(found.shape[1] - WINDOW, 0)
            starts = trainer.random.integers(0, last + 1, min(6, 1 + last // 32))
            if turn:
                top = model.passages(found).argmax()
                starts = np.array([top]) if label else np.append(starts[:3], top)
            inputs.append(_windows(found, starts))
            targets += [label] * len(inputs[-1])
        inputs, targets = np.concatenate(inputs), np.array(targets)
        for _ in range(steps):
            drawn = trainer.random.integers(0, len(targets), batch)
            trainer.step(inputs[drawn], targets[drawn])
    model = trainer.model()
    apart = buckets[3::4] if len(set(labels[3::4].tolist())) == 2 else buckets
    model.slope, model.intercept = _line(
        np.array([model.passages(found).max() for found in apart]), labels[3::4] if apart is not buckets else labels
    )
    return model


def _line(evidence: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Logistic regression on one value, by Newton steps."""
    centre, scale = evidence.mean(), evidence.std() or 1.0
    rows = np.stack([(evidence - centre) / scale, np.ones(len(evidence))], 1)
    line = np.zeros(2)
    for _ in range(50):
        odds = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        curve = (rows * (odds * (1 - odds))[:, None]).T @ rows + ridge * np.eye(2)
        line -= np.linalg.solve(curve, rows.T @ (odds - labels) + ridge * line)
    return float(line[0] / scale), float(line[1] - line[0] * centre / scale)


def held_out(folds: int = 5) -> Column:
    """True for the documents that no model is trained on: one in ``folds`` by the CRC-32 of the id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1500, max_characters: int = 20_000) -> ToxicityModel:
    """Train on up to ``per_class`` toxic and twice as many other documents that are not held out.

    ``labels(doc_id, toxic)`` with null labels left out. The sample is drawn by hash from documents of at most
    ``max_characters``, which bounds what the driver reads.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(F.col("toxic").isin(0, 1) & ~held_out())
    draw = lambda toxic, n: usable.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    drawn = F.broadcast(draw(1, per_class).unionByName(draw(0, 2 * per_class)))
    short = docs.select("doc_id", "text").filter(F.length("text") <= max_characters)
    sample = short.join(drawn, "doc_id").toPandas().sort_values(["doc_id", "text"], kind="stable")
    return train(sample["text"].tolist(), sample["toxic"].tolist())


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Score of ``text`` from 0 to 1; null counts as the empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score("text")


def reject_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; null and empty texts are scored, repeated rows alike."""
    return docs.filter(toxicity_score(docs.sparkSession, fit_toxicity(docs, labels)) < threshold)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with the fold that training never saw marked as held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
