"""Operators on hand-made rows: connected components, seeded samples and linear trends."""

from __future__ import annotations

import collections

from carepulse.operators.components import connected_components
from carepulse.operators.sampling import seeded_sample
from carepulse.operators.trend import linear_fit


def test_components_chains_cycles_and_singletons(spark):
    edges = [(1, 2), (2, 3), (3, 4), (10, 11), (11, 10), (20, 21), (21, 22), (22, 20), (30, 30)]
    chain = [(100 + i, 101 + i) for i in range(40)]  # a long chain needs several rounds
    df = spark.createDataFrame(edges + chain, "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert {v: got[v] for v in (1, 2, 3, 4)} == {1: 1, 2: 1, 3: 1, 4: 1}
    assert got[10] == got[11] == 10 and got[20] == got[21] == got[22] == 20
    assert 30 not in got
    assert {got[v] for v in range(100, 141)} == {100}


def test_seeded_sample_sizes_and_repeatability(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    for size in (0, 1, 37, 5000, 9000):
        rows = seeded_sample(df, ["k"], size, seed=3).collect()
        assert len(rows) == min(size, 5000)
        assert len({r.k for r in rows}) == len(rows)
    a = sorted(r.k for r in seeded_sample(df, ["k"], 100, seed=3).collect())
    b = sorted(r.k for r in seeded_sample(df, ["k"], 100, seed=3).collect())
    c = sorted(r.k for r in seeded_sample(df, ["k"], 100, seed=4).collect())
    assert a == b and a != c


def test_seeded_sample_is_close_to_uniform(spark):
    df = spark.range(0, 20).withColumnRenamed("id", "k")
    counts = collections.Counter()
    for seed in range(150):
        counts.update(r.k for r in seeded_sample(df, ["k"], 5, seed=seed).collect())
    expected = 150 * 5 / 20
    assert len(counts) == 20 and sum(counts.values()) == 750
    assert all(abs(c - expected) < 0.5 * expected for c in counts.values())


def test_linear_fit_recovers_a_line(spark):
    rows = [(1, float(t), 3.0 + 0.5 * t) for t in range(30)] + [(2, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "g long, t double, y double")
    fits = {r.g: r for r in linear_fit(df, ["g"], "t", "y", min_points=2).collect()}
    assert set(fits) == {1}
    assert abs(fits[1].intercept - 3.0) < 1e-9 and abs(fits[1].slope - 0.5) < 1e-9 and fits[1].points == 30
