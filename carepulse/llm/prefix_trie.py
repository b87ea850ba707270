"""Prefix trie of conversations, aggregated by ROLLUP over one column per turn.

Conversations that begin with the same turns share the nodes of those turns. Eight neighbouring turns make one row of
eight columns, and ROLLUP over them aggregates all their prefixes together; ``grouping_id`` tells how many turns a prefix
has. The turns after them continue in a row of their own, keyed by the node at which the row before it ended.

A first pass finds the smallest conversation of every node, its owner. The nodes that a conversation owns are the last
ones of its path, so a few numbers for each conversation say what it adds to the trie. The second pass sums these over
the members of every node, which gives all subtree totals without walking the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import stored

WIDTH = 8
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
#: A node is named by two 64-bit hashes, each the XOR of one hash for every turn on the way to it.
LANES = ("a", "b")


def lane(name: str, position: Column, turn: Column) -> Column:
    return F.xxhash64(F.lit(name), position.cast("long"), turn)


def xor(columns: list[Column]) -> Column:
    total = columns[0]
    for column in columns[1:]:
        total = total.bitwiseXOR(column)
    return total


def placed_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``position`` (from 1) in its conversation, text bytes up to it, and the node that it leads to.

    Rows are dealt out by ranges of conversation and turn, so that one with very many turns is spread over tasks; what
    lies in earlier ranges is added from one row for each range and conversation.
    """
    rows = turns.filter(F.col("conv_id").isNotNull()).select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = ("conv_id", "turn", "role", "text")
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id",
        F.spark_partition_id().alias("range"),
        F.monotonically_increasing_id().alias("place"),
        F.octet_length("text").cast("long").alias("size"),
        F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256).alias("said"),
    )
    rows = stored(rows, "ranged-turns")
    running = Window.partitionBy("conv_id", "range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)

    def carried(rows: DataFrame, add, columns: dict[str, Column]) -> DataFrame:
        """``columns`` added up by ``add`` over each conversation so far: in the row's range and in those before it."""
        sums = rows.groupBy("conv_id", "range").agg(*[add(c).alias(f"{n}_before") for n, c in columns.items()])
        before = sums.select("conv_id", "range", *[F.coalesce(add(f"{n}_before").over(earlier), F.lit(0)).alias(f"{n}_before") for n in columns])
        return rows.withColumns({n: add(c).over(running) for n, c in columns.items()}).join(before, ["conv_id", "range"])

    counted = carried(rows, F.sum, {"position": F.lit(1).cast("long"), "upto": F.col("size")})
    counted = counted.select(*rows.columns, *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in ("position", "upto")])
    named = carried(counted, F.bit_xor, {name: lane(name, F.col("position"), F.col("said")) for name in LANES})
    return named.select("conv_id", "position", "said", "size", "upto", *[F.col(n).bitwiseXOR(F.col(f"{n}_before")).alias(n) for n in LANES])


def turn_columns(placed: DataFrame) -> DataFrame:
    """One row for each conversation and ``WIDTH`` turns: the turns as columns, and the node before them."""
    slot = (F.col("position") - 1) % WIDTH
    here = lambda i, column: F.max(F.when(slot == i, column))
    before = [here(0, F.col(n).bitwiseXOR(lane(n, F.col("position"), F.col("said")))).alias(f"from_{n}") for n in LANES]
    block = F.floor((F.col("position") - 1) / WIDTH).alias("block")
    return placed.groupBy("conv_id", block).agg(*before, *[here(i, F.col("said")).alias(t) for i, t in enumerate(TURNS)])


def all_prefixes(rows: DataFrame, measures: str) -> DataFrame:
    """``measures`` over the members of every node: all prefixes of all rows of turns, by one ROLLUP.

    Adds ``depth``, the node's name and, below the root, its parent's.
    """
    turns = ", ".join(TURNS)
    rolled = rows.sparkSession.sql(
        f"""SELECT block, from_a, from_b, {turns}, {WIDTH} - bit_count(grouping_id()) AS level, {measures}
            FROM {{rows}} GROUP BY block, from_a, from_b, ROLLUP ({turns})""",
        rows=rows,
    )
    # shorter conversations leave columns empty, which makes groups that are no prefixes
    whole = F.size(F.array_compact(F.array(*TURNS))) == F.col("level")
    nodes = rolled.filter(whole & ((F.col("level") > 0) | (F.col("block") == 0))).withColumn("depth", F.col("block") * WIDTH + F.col("level"))
    last = F.coalesce(*reversed([F.col(t) for t in TURNS]))
    for name in LANES:
        steps = [F.when(F.col(t).isNotNull(), lane(name, F.col("block") * WIDTH + i, F.col(t))).otherwise(F.lit(0)) for i, t in enumerate(TURNS, 1)]
        nodes = nodes.withColumn(name, xor([F.col(f"from_{name}"), *steps]))
        nodes = nodes.withColumn(f"parent_{name}", F.when(F.col("depth") > 0, F.col(name).bitwiseXOR(lane(name, F.col("depth"), last))))
    return nodes.drop("block", "level", "from_a", "from_b", *TURNS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns(conv_id, turn, role, text)``: its nodes, and the node at which each conversation ends.

    Two turns are equal if role and text are. A node is named by ``a`` and ``b`` and has: ``conv_id``, its smallest member
    (members begin with the node's turns); ``depth``, its number of turns, 0 at the root; ``parent_conv_id``; ``n_convs``
    members; ``n_children``; ``n_leaves`` in its subtree; ``saved_bytes``, the text that the subtree stores once instead of
    once for each member. ``conversations(conv_id)`` adds members without turns.

    Turns are ordered by number, nulls first, ties by role and text; null roles and texts are empty; rows without a
    conv_id and other columns are left out; repeated rows are turns of their own. Texts are compared whole, by digest.
    No conversations, no nodes.
    """
    placed = stored(placed_turns(turns), "placed-turns")
    members = placed.groupBy("conv_id").agg(F.max("position").alias("turns"), F.max("upto").alias("bytes"))
    rows = turn_columns(placed)
    if conversations is not None:
        silent = conversations.select("conv_id").filter(F.col("conv_id").isNotNull()).distinct().join(members, "conv_id", "left_anti")
        zero = F.lit(0).cast("long")
        members = members.unionByName(silent.select("conv_id", zero.alias("turns"), zero.alias("bytes")))
        rows = rows.unionByName(silent.select("conv_id", *[zero.alias(c) for c in ("block", "from_a", "from_b")]), allowMissingColumns=True)
    rows = stored(rows.join(members, "conv_id"), "turn-columns")

    owners = all_prefixes(rows, "min(conv_id) AS conv_id, max(turns) AS longest").groupBy("conv_id").agg(
        F.min("depth").alias("position"), F.max((F.col("depth") == F.col("longest")).cast("int")).alias("leaf")
    )
    bytes_before = F.coalesce(F.col("upto") - F.col("size"), F.lit(0))
    owners = owners.join(placed.select("conv_id", "position", "upto", "size"), ["conv_id", "position"], "left").select("conv_id", "leaf", bytes_before.alias("shared"))
    # a conversation that equals a smaller one owns nothing: all its bytes are shared
    weighed = rows.join(owners, "conv_id", "left").withColumns({"leaf": F.coalesce("leaf", F.lit(0)), "shared": F.coalesce("shared", "bytes")})
    nodes = stored(
        all_prefixes(weighed, "min(struct(conv_id, shared)) AS owner, count(*) AS n_convs, sum(leaf) AS n_leaves, sum(shared) AS shared"),
        "trie-nodes",
    )
    children = nodes.groupBy("parent_a", "parent_b").agg(F.count(F.lit(1)).alias("n_children"))
    children = children.select(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), "n_children")
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("owner.conv_id").alias("parent_conv_id"))
    found = (
        nodes.withColumns({"conv_id": F.col("owner.conv_id"), "position": F.col("depth")})
        .join(placed.select("conv_id", "position", "upto", "size"), ["conv_id", "position"], "left")
        .join(children, ["a", "b"], "left")
        .join(parents, ["parent_a", "parent_b"], "left")
    )
    # members but the owner share at least the bytes before the node; what they share beyond these is saved below it
    saved = F.col("shared") - F.col("owner.shared") - (F.col("n_convs") - 1) * bytes_before
    found = found.select(
        "a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", saved.alias("saved_bytes")
    )
    ends = members.withColumnRenamed("turns", "position").join(placed, ["conv_id", "position"], "left")
    return found, ends.select("conv_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in LANES])


def end_digests(ends: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``ends_sha256`` of the ids that end at a node, ascending and joined by commas.

    The ids of one node are hashed as they stream by, so any number of equal conversations fits in memory.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, None
        for batch in batches:
            done = []
            for key, ids in batch.groupby(["a", "b"], sort=False)["conv_id"]:
                text = ",".join(map(str, ids)).encode()
                if key == node:
                    sha.update(b"," + text)
                else:
                    done += [(*node, sha.hexdigest())] if node else []
                    node, sha = key, hashlib.sha256(text)
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, sha.hexdigest())], columns=["a", "b", "ends_sha256"])

    return ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInPandas(digest, "a long, b long, ends_sha256 string")


def trie_digest(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie`, each with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(end_digests(ends), ["a", "b"], "left").select(
        *[F.col(c).cast("long").alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves")],
        F.col("saved_bytes").cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
