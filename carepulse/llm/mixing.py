"""Mixing document sources to target weights.

The token shares of the sources are raised to an exponent between 0 (all sources alike) and 1 (as they
are) and normalised. Bisection finds the exponent that meets a target entropy or a repetition limit.
Each source is split into blocks by a seeded hash of its documents; an epoch visits a source's blocks in
a permutation of its own, and epochs follow one another until the source's token budget is used. Only
the block totals are ever sorted, never the documents of a source.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
ADDED = ("mix_tokens", "mix_weight", "mix_epoch", "mix_position")
#: Up to so many blocks of all sources, about 60 MB, are broadcast.
BROADCAST_BLOCKS = 500_000


def tempered_weights(tokens: list[float], exponent: float) -> list[float]:
    """Normalised ``share ** exponent``; sources without tokens get weight 0."""
    total = sum(tokens) or 1.0
    raised = [(t / total) ** exponent if t > 0 else 0.0 for t in tokens]
    scale = sum(raised) or 1.0
    return [r / scale for r in raised]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w > 0)


def repetition(tokens: list[float], weights: list[float]) -> float:
    """How often the most repeated source is read while the least repeated one is read once."""
    rates = [w / t for t, w in zip(tokens, weights) if t > 0]
    return max(rates) / min(rates) if rates else 1.0


def fit_exponent(tokens: list[float], target_entropy: float | None = None, max_repetition: float | None = None) -> float:
    """The smallest exponent in [0, 1] whose weights stay within both targets.

    Entropy and repetition both fall as the exponent grows, so each is found by bisection. An entropy
    outside the reachable range gives the nearer end.
    """

    def smallest(holds) -> float:
        low, high = 0.0, 1.0
        if holds(low):
            return low
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if holds(middle) else (middle, high)
        return high

    found = 0.0
    if target_entropy is not None:
        found = max(found, smallest(lambda a: entropy(tempered_weights(tokens, a)) <= target_entropy))
    if max_repetition is not None:
        found = max(found, smallest(lambda a: repetition(tokens, tempered_weights(tokens, a)) <= max_repetition))
    return found


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_repetition: float | None = 2.0,
    token_budget: float | None = None,
    seed: int = 17,
    blocks: int = 1024,
    max_sources: int = 100_000,
) -> DataFrame:
    """Every placement of a document in the mixture: the columns of ``docs`` and four more.

    ``mix_tokens`` is the document's word count, ``mix_weight`` its source's share of the mixture,
    ``mix_epoch`` the pass over the source (from 0), and ``mix_position`` a place in [0, 1): reading the
    placements by it gives every stretch of the mixture the target weights.

    Without ``token_budget`` the mixture is as short as it can be with every document in it at least
    once. With one, a source whose budget is below its size is read in part, to the nearest block
    (1 / ``blocks`` of the source).

    Null sources form a source of their own. Null and empty texts have no tokens; a source made of them
    alone is read once. Repeated rows are placed like any other row. Columns of ``docs`` that carry one of
    the four names are replaced. The source totals are read by the driver, which refuses more than
    ``max_sources`` of them.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.drop(*ADDED).withColumn("mix_tokens", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks))
    totals = (
        docs.groupBy(F.col("source").alias("b_source"), block.alias("b_block"))
        .agg(F.sum("mix_tokens").alias("tokens"))
        .checkpoint()
    )
    sources = totals.groupBy("b_source").agg(F.sum("tokens").alias("tokens")).limit(max_sources + 1).collect()
    if len(sources) > max_sources:
        raise ValueError(f"more than {max_sources} sources")
    visits = _block_visits(spark, totals, sources, target_entropy, max_repetition, token_budget, seed)
    if len(sources) * blocks <= BROADCAST_BLOCKS:
        visits = F.broadcast(visits)
    joined = docs.join(visits, F.col("source").eqNullSafe(F.col("b_source")) & (block == F.col("b_block")))
    within = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    kept = [c for c in docs.columns]
    return joined.select(*[docs[c] for c in kept], "mix_weight", F.explode("visits").alias("v")).select(
        *kept,
        "mix_weight",
        F.col("v.epoch").alias("mix_epoch"),
        (F.col("v.start") + within * F.col("v.length")).alias("mix_position"),
    )


def _block_visits(
    spark: SparkSession,
    totals: DataFrame,
    sources: list,
    target_entropy: float | None,
    max_repetition: float | None,
    token_budget: float | None,
    seed: int,
) -> DataFrame:
    """Per block of a source: the epochs that read it, with its place in the mixture."""
    tokens = [float(r.tokens) for r in sources]
    weights = tempered_weights(tokens, fit_exponent(tokens, target_entropy, max_repetition))
    whole = max((t / w for t, w in zip(tokens, weights) if w > 0), default=0.0)
    budget = whole if token_budget is None else token_budget
    plan = spark.createDataFrame(
        [(r.b_source, t, w, max(w * budget, t) if token_budget is None else w * budget) for r, t, w in zip(sources, tokens, weights)],
        "p_source string, source_tokens double, mix_weight double, budget double",
    )
    epochs = F.greatest(F.lit(1), F.ceil(F.col("budget") / F.greatest("source_tokens", F.lit(1.0)) - 1e-9)).cast("int")
    order = Window.partitionBy("b_source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "b_block"), "b_block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        totals.join(F.broadcast(plan), F.col("b_source").eqNullSafe(F.col("p_source")))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs - 1)))
        .withColumn("start", before + F.col("epoch") * F.col("source_tokens"))
        .filter((F.col("start") + F.col("tokens") / 2 <= F.col("budget")) | ((F.col("epoch") == 0) & (F.col("budget") >= F.col("source_tokens"))))
        .withColumn("scale", F.greatest("budget", F.col("start") + F.col("tokens"), F.lit(1.0)))
        .groupBy("b_source", "b_block", "mix_weight")
        .agg(F.collect_list(F.struct("epoch", (F.col("start") / F.col("scale")).alias("start"), (F.col("tokens") / F.col("scale")).alias("length"))).alias("visits"))
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Placements of all documents in a mixture that reads no source more than twice as often as another."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs, max_repetition=2.0).select("doc_id", "source", *ADDED)
