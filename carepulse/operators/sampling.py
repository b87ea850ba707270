"""Exact-size uniform samples that are repeatable for a seed.

Every row gets a seeded 64-bit hash of its key as its priority; the sample is the ``size`` rows of
lowest priority, so every subset of that size is equally likely and the same seed picks the same rows.
To avoid a top-k buffer sized by ``size`` (and any single-task global sort), priorities are split into
1024 equal ranges: one aggregate counts rows per range (1024 numbers), whole ranges below the one where
the running count crosses ``size`` are kept, and only that one range is ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 10


def seeded_sample(df: DataFrame, key: list[str], size: int, seed: int = 42) -> DataFrame:
    """``min(size, rows)`` distinct rows chosen uniformly at random, the same for the same seed and input."""
    if size <= 0:
        return df.limit(0)
    ranked = df.withColumn("_priority", F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key])).withColumn(
        "_range", F.shiftright(F.col("_priority"), 64 - RANGE_BITS)
    )
    counts = sorted((r["_range"], r["n"]) for r in ranked.groupBy("_range").agg(F.count("*").alias("n")).collect())
    taken, whole, boundary, rest = 0, [], None, 0
    for bucket, n in counts:
        if taken + n <= size:
            whole.append(bucket)
            taken += n
            continue
        boundary, rest = bucket, size - taken
        break
    keep = ranked.filter(F.col("_range").isin(whole)) if whole else ranked.limit(0)
    if boundary is not None and rest > 0:
        order = Window.partitionBy("_range").orderBy("_priority", *key)
        edge = (
            ranked.filter(F.col("_range") == boundary)
            .withColumn("_n", F.row_number().over(order))
            .filter(F.col("_n") <= rest)
            .drop("_n")
        )
        keep = keep.unionByName(edge)
    return keep.drop("_priority", "_range")
