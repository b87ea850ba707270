import hashlib
import random
from collections import defaultdict

import pytest

from carepulse.llm.prefix_trie import trie_digest

SCHEMA = "conv_id long, turn int, role string, text string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def expected(convs):
    """The trie built node by node from ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    found = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in ids if len(convs[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        found.append((ids[0], len(path), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def table(spark, convs):
    # Made up for the test: short turns of one letter.
    rows = [(conv, i, role, text) for conv, turns in convs.items() for i, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in convs], "conv_id long")


def got(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=str)


@pytest.mark.parametrize("longest", [5, 30])
def test_equals_the_trie_built_node_by_node(spark, longest):
    rng = random.Random(longest)
    turn = lambda: (rng.choice(("user", "assistant")), rng.choice(("", "a", "ü", "bcd")))
    convs = {}
    for conv in rng.sample(range(1000), 60):
        base = list(rng.choice(list(convs.values()) or [[]]))
        convs[conv] = base[: rng.randint(0, len(base))] + [turn() for _ in range(rng.choice((0, 0, 1, 3, longest)))]
    convs |= {2000 + i: [("user", "same")] * 9 for i in range(20)}
    assert got(trie_digest(*table(spark, convs))) == expected(convs)


def test_odd_rows(spark):
    rows = [(1, None, None, "b"), (1, 0, "user", None), (1, 0, "user", None), (2, 3, "", "b"), (None, 1, "user", "x"), (3, 1, "user", "y" * 300_000)]
    convs = {1: [("", "b"), ("user", ""), ("user", "")], 2: [("", "b")], 3: [("user", "y" * 300_000)]}
    assert got(trie_digest(spark.createDataFrame([(*r, 7) for r in rows], SCHEMA + ", depth int"))) == expected(convs)
    assert trie_digest(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = spark.createDataFrame([(5,), (4,)], "conv_id long")
    assert got(trie_digest(spark.createDataFrame([], SCHEMA), alone)) == expected({4: [], 5: []})


def test_one_conversation_over_many_ranges(spark):
    convs = {1: [("user", str(i % 7)) for i in range(400)], 2: [("user", str(i % 7)) for i in range(390)] + [("user", "end")]}
    turns, _ = table(spark, convs)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert got(trie_digest(turns)) == expected(convs)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
