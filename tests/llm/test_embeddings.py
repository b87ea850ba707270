import numpy as np
import pandas as pd

from carepulse.llm import embeddings
from carepulse.llm.embeddings import near_duplicate_embeddings

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors, threshold=0.9):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= threshold
    np.fill_diagonal(near, False)
    root = np.arange(len(near))
    for _ in range(len(near)):
        new = np.minimum(root, np.where(near, root[None, :], len(near)).min(1))
        if (new == root).all():
            break
        root = new
    return near.sum(1), root


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 64)  # so that a crowd spans several tiles
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 32))
    vectors = np.concatenate([c + rng.normal(size=(n, 32)) * 0.2 for c, n in zip(centres, [1, 2, 5, 400] + [10] * 26)]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = near_duplicate_embeddings(spark.createDataFrame(rows, SCHEMA)).toPandas().sort_values("vec_id")
    links, root = brute_force(vectors.astype(np.float64))
    assert found.n_links.sum() >= 0.9 * links.sum() and (found.n_links <= links).all()
    assert (found.component_id.to_numpy() == root).mean() > 0.95


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 0.1]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, []), (9, [1.0, None]), (10, [1.0, 0.0, 0.0]), (11, [-0.0, 1.0]), (12, [0.0, 1.0])]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1] == (2, 1, True) and found[2] == (2, 1, False) and found[3] == (2, 1, False)
    assert found[11] == (1, 11, True) and found[12] == (1, 11, False)
    assert all(found[i] == (0, i, True) for i in (4, 5, 6, 7, 8, 9, 10))
    assert near_duplicate_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_match_brute_force_over_many_cells(spark):
    rng = np.random.default_rng(5)
    vectors = (np.repeat(rng.normal(size=(600, 32)), 10, 0) + rng.normal(size=(6000, 32)) * 0.25).astype(np.float32)
    found = near_duplicate_embeddings(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)).toPandas().sort_values("vec_id")
    links, _ = brute_force(vectors.astype(np.float64))
    assert found.n_links.sum() >= 0.98 * links.sum() and (found.n_links <= links).all()


def test_a_pair_counts_in_the_smallest_cell_that_both_are_in():
    codes, factor = embeddings.binary_codes(np.array([[1.0, 0.0], [0.995, 0.0995]]))
    rows = pd.DataFrame({"id": [1, 2], "copies": 1, "vector": [[1.0, 0.0], [1.0, 0.1]], "code": list(map(bytes, codes)), "factor": factor, "cells": [[5, 7, 3], [9, 3, 7]], "side": 0, "alone": True})
    assert embeddings.compare_tile(rows.assign(cell=3), 0.9).links.tolist() == [1, 1, 0]
    assert embeddings.compare_tile(rows.assign(cell=7), 0.9).empty


def test_null_and_repeated_ids_keep_their_own_links(spark):
    rows = [(None, [1.0, 0.0]), (5, [1.0, 0.01]), (5, [0.0, 1.0]), (7, [0.0, 2.0]), (8, [0.01, 1.0]), (None, [-1.0, 0.0]), (None, None)]
    found = near_duplicate_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.vec_id, *r[1:]) for r in found), key=str) == sorted(
        [(None, 1, 5, False), (5, 1, 5, True), (5, 2, 5, True), (7, 2, 5, False), (8, 2, 5, False), (None, 0, None, True), (None, 0, None, True)], key=str
    )


def test_vectors_that_all_point_one_way_are_still_split(spark):
    rng = np.random.default_rng(7)
    common = rng.normal(size=64)
    own = np.repeat(rng.normal(size=(1500, 64)), 4, 0) + rng.normal(size=(6000, 64)) * 0.35
    vectors = (2.5 * common + own).astype(np.float32)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (units[::7] @ units[::11].T).mean() > 0.75
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = near_duplicate_embeddings(table).toPandas().sort_values("vec_id")
    links, _ = brute_force(vectors.astype(np.float64))
    assert found.n_links.sum() >= 0.9 * links.sum() and (found.n_links <= links).all()
