"""Connected components of an undirected edge list, as iterated DataFrame joins.

Each round lets every vertex take the smallest label among itself and its neighbours, then jumps each
label to its own label (``label = label[label]``), which shortens long chains geometrically. The loop
ends when a round changes no label; each round's labels are checkpointed to the shared checkpoint
folder so the plan stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.session import checkpoint_root


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``edges(src, dst)`` -> ``(vertex, component)``, component = smallest vertex id of the component."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = (
        both.groupBy(F.col("src").alias("vertex"))
        .agg(F.min("dst").alias("n"))
        .select("vertex", F.least("vertex", "n").alias("label"))
        .checkpoint()
    )
    for _ in range(max_rounds):
        spread = (
            both.join(labels.withColumnRenamed("vertex", "src").withColumnRenamed("label", "src_label"), "src")
            .groupBy(F.col("dst").alias("vertex"))
            .agg(F.min("src_label").alias("nbr"))
        )
        merged = labels.join(spread, "vertex", "left").select(
            "vertex", F.least("label", F.coalesce("nbr", "label")).alias("label")
        )
        jumped = (
            merged.alias("m")
            .join(merged.alias("p"), F.col("m.label") == F.col("p.vertex"), "left")
            .select(F.col("m.vertex").alias("vertex"), F.least("m.label", F.coalesce("p.label", "m.label")).alias("label"))
            .checkpoint()
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "vertex").filter(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    return labels.withColumnRenamed("label", "component")
