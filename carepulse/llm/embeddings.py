"""Near-duplicate embeddings by randomly rotated binary codes.

A unit vector is rotated at random and kept as the signs of its coordinates, with a correction factor: its inner
product with its own code. Dividing a code's inner product with another vector by the factor estimates the cosine
without bias, with an error whose bound follows from the factor. Only pairs whose upper bound reaches the threshold
are computed again in double precision. Codes and factors are worked out once and stored beside the vectors.

Which vectors are compared follows from cells around a bounded sample of vectors: a vector is in its nearest
cells, and vectors that share a cell are compared. Nearness to a cell is measured from the mean of the sample, since
text embeddings often all point much the same way. Equal vectors are compared once. Large cells are cut into tiles, and each pair of
tiles is a group of its own.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.operators.components import connected_components

TILE = 1024
#: The centres of all cells are sent to every executor. Their number grows with the square root of the vectors' up to this size:
#: enough for 6e10 vectors of 64 dimensions, or 4e8 of 768.
CENTRE_BYTES = 64 << 20
CODE_BITS = 256
#: Standard deviations of the estimate's error that its bound covers.
CONFIDENCE = 4.0


@lru_cache(maxsize=4)
def rotation(dimensions: int, seed: int = 11) -> np.ndarray:
    """Orthonormal columns that turn a vector into at least ``CODE_BITS`` random coordinates."""
    bits = max(CODE_BITS, dimensions)
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, dimensions)))[0].T.astype(np.float32)


def binary_codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated vectors, eight to a byte, and the correction factor of each: its inner product with its code."""
    turned = units.astype(np.float32) @ rotation(units.shape[1])
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(1) / np.float32(np.sqrt(turned.shape[1]))


def close_pairs(left: np.ndarray, right: np.ndarray, codes: np.ndarray, factor: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs of unit vectors whose cosine is at least ``threshold``; ``codes`` and ``factor`` are those of ``left``."""
    turned = right.astype(np.float32) @ rotation(right.shape[1])
    bits = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    estimate = signs @ turned.T / (factor * np.float32(np.sqrt(bits)))[:, None]
    error = CONFIDENCE * np.sqrt((1 - np.minimum(factor, 1) ** 2) / factor**2 / (bits - 1))
    i, j = np.nonzero(estimate + error[:, None] >= threshold)
    exact = np.concatenate([np.einsum("ij,ij->i", left[i[at : at + 65536]], right[j[at : at + 65536]]) for at in range(0, len(i), 65536)] or [np.empty(0)])
    return i[exact >= threshold], j[exact >= threshold]


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _seen_from(mean: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Directions of ``units`` as seen from ``mean``."""
    rest = units - mean
    return (rest / np.maximum(np.linalg.norm(rest, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def cells_to_visit(units: np.ndarray, mean: np.ndarray, centres: np.ndarray, threshold: float, recall: float) -> int:
    """In how many of its nearest cells each vector must be, so that this share of pairs at the very threshold meet.

    Measured on ``units``, none of them a centre, each with a partner at the threshold on the way to another vector.
    """
    units = units[: max(64, (1 << 22) // len(centres))]
    aside = np.roll(units, 1, axis=0)
    aside = aside - (aside * units).sum(1, keepdims=True) * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    ranks = [np.argsort(np.argsort(-(_seen_from(mean, u) @ centres.T), axis=1), axis=1) for u in (units, threshold * units + (1 - threshold**2) ** 0.5 * aside)]
    return int(np.quantile(np.maximum(*ranks).min(1), recall, method="higher")) + 1


def apart(units: np.ndarray, most: float = 0.7) -> np.ndarray:
    """The vectors that are not within a cosine of ``most`` of an earlier one kept, so that a crowd has one centre."""
    kept = np.empty_like(units)
    n = 0
    for unit in units:
        if not n or (kept[:n] @ unit).max() < most:
            kept[n] = unit
            n += 1
    return kept[:n]


def compare_tile(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within a pair of tiles: per vector how many rows it is linked to, and ties that keep linked vectors together.

    ``rows`` holds ``id``, ``copies``, ``vector``, ``code``, ``factor``, ``cells``, ``cell``, ``side`` and ``alone``; pairs are made between side 0 and side 1, or
    within side 0 if it is alone. A pair counts in the smallest of the cells that both its vectors are in.
    """
    rows = rows.sort_values("id", ignore_index=True)
    side, cell = rows["side"].to_numpy(), int(rows["cell"].iloc[0])
    units, ids, copies = _units(rows["vector"]), rows["id"].to_numpy(), rows["copies"].to_numpy()
    a = np.flatnonzero(side == 0)
    within = bool(rows["alone"].iloc[0])
    b = a if within else np.flatnonzero(side == 1)
    i = j = np.empty(0, int)
    if len(a) and len(b):
        codes = np.frombuffer(b"".join(rows["code"].iloc[a]), np.uint8).reshape(len(a), -1)
        i, j = close_pairs(units[a], units[b], codes, rows["factor"].to_numpy(np.float32)[a], threshold)
    i, j = a[i], b[j]
    if within:
        i, j = i[i < j], j[i < j]
    cells = np.stack(rows["cells"].to_numpy())
    first = np.full(len(i), np.iinfo(np.int64).max)
    for one in cells.T:
        shared = (one[i][:, None] == cells[j]).any(1)
        first = np.where(shared, np.minimum(first, one[i]), first)
    i, j = i[first == cell], j[first == cell]
    links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
    tie = np.full(len(rows), len(rows))
    np.minimum.at(tie, np.maximum(i, j), np.minimum(i, j))
    linked = np.flatnonzero(links)
    # Each vector is tied to its first link; further links matter only where they join what is not yet joined.
    root = np.arange(len(rows))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    ties = []
    for x in np.flatnonzero(tie < len(rows)):
        root[find(x)] = find(tie[x])
        ties.append((ids[x], ids[tie[x]]))
    top = np.array([find(x) for x in range(len(rows))])
    for x, y in set(zip(top[i][top[i] != top[j]].tolist(), top[j][top[i] != top[j]].tolist())):
        if find(x) != find(y):
            root[find(x)] = find(y)
            ties.append((ids[x], ids[y]))
    counted = pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64), "other": None})
    tied = pd.DataFrame(ties, columns=["id", "other"]).assign(links=0)
    return pd.concat([counted, tied[["id", "links", "other"]]]).astype({"id": "int64", "links": "int64", "other": "Int64"})


def near_duplicate_embeddings(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.95, seed: int = 11) -> DataFrame:
    """``vectors(vec_id, embedding)`` with ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows at a cosine of at least ``threshold``; ``component_id`` is the smallest vec_id that
    links lead to. Vectors that are null, empty, zero or hold null or non-finite components link with nothing, and vectors of
    different lengths are never compared. Repeated rows are linked with each other. Rows are told apart by their vectors: those that share
    a vec_id, or have none, get links and groups of their own, and a group without any vec_id has a null ``component_id``. Other columns
    are left out. Pairs at the very threshold are found with probability ``recall``, closer ones more surely. Every vector is indexed; the centres of the cells are a sample of at most ``CENTRE_BYTES``.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    alone = rows.filter(~valid).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    rows = rows.filter(valid).withColumn("vector", F.transform("vector", lambda x: F.when(x == 0, F.abs(x)).otherwise(x)))  # -0.0 is 0.0
    distinct = rows.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    groups = stored(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    found = _links(groups, threshold, recall, seed).checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    ties = found.filter("other IS NOT NULL").select(F.col("id").alias("src"), F.col("other").alias("dst"))
    roots = connected_components(ties).withColumnRenamed("vertex", "id")
    named = groups.join(links, "id", "left").join(roots, "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select(
        F.col("vector").alias("g_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    linked = rows.join(named, F.col("vector") == F.col("g_vector")).select("vec_id", "n_links", "component_id")
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(groups: DataFrame, threshold: float, recall: float, seed: int) -> DataFrame:
    """``(id, links, other)`` of distinct vectors: linked rows counted by ``id``, and ties between linked vectors."""
    spark = groups.sparkSession
    totals = groups.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    cells = int(max(1, min(totals[0] ** 0.5, CENTRE_BYTES / (4 * (totals[1] or 1)))))
    sample = groups.orderBy(F.xxhash64(F.lit(seed), "vector")).limit(2 * cells).select("vector").toPandas()["vector"]
    centres: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}
    for size in {len(v) for v in sample}:
        units = _units(pd.Series([v for v in sample if len(v) == size]))
        mean = units.mean(0) if len(units) > 1 else np.zeros(size)
        half = (len(units) + 1) // 2
        known = apart(_seen_from(mean, units[:half]))
        centres[size] = mean, known, cells_to_visit(units[half:], mean, known, threshold, recall) if len(units) > 1 else 1
    shared = spark.sparkContext.broadcast(centres)

    @F.pandas_udf("cells array<int>, code binary, factor float")
    def index(vectors: pd.Series) -> pd.DataFrame:
        """The nearest cells and the code; vectors of a length that the sample lacks share one cell for each length."""
        found = [None] * len(vectors)
        lengths = vectors.map(len).to_numpy()
        for size in set(lengths.tolist()):
            rows = np.flatnonzero(lengths == size)
            units = _units(vectors.iloc[rows])
            near = np.zeros((len(rows), 1), int)
            if size in shared.value:
                mean, known, visits = shared.value[size]
                near = np.argsort(-(_seen_from(mean, units) @ known.T), axis=1)[:, :visits]
            codes, factor = binary_codes(units)
            for row, *entry in zip(rows, near, map(bytes, codes), factor):
                found[row] = entry
        return pd.DataFrame(found, columns=["cells", "code", "factor"])

    placed = groups.withColumn("entry", index("vector")).select("id", "copies", "vector", "entry.*", F.size("vector").alias("size"))
    placed = placed.withColumn("cell", F.explode(F.array_distinct("cells")))
    placed = stored(placed, "vector-cells")
    tiles = placed.groupBy(F.col("size").alias("t_size"), F.col("cell").alias("t_cell")).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    tiled = placed.join(F.broadcast(tiles), (F.col("size") == F.col("t_size")) & (F.col("cell") == F.col("t_cell")))
    tile = F.pmod(F.xxhash64(F.lit(seed), "id"), F.col("tiles")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda other: F.struct(F.least("tile", other).alias("low"), F.greatest("tile", other).alias("high"), (F.col("tile") > other).cast("int").alias("side")),
    )
    spread = tiled.withColumn("tile", tile).withColumn("pair", F.explode(pairs)).withColumn("alone", F.col("pair.low") == F.col("pair.high"))
    spread = spread.select("id", "copies", "vector", "code", "factor", "cells", "size", "cell", "pair.*", "alone")
    return spread.groupBy("size", "cell", "low", "high").applyInPandas(lambda rows: compare_tile(rows, threshold), "id long, links long, other long")


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return near_duplicate_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
