"""Search by counting collisions against brute force."""

import numpy as np
import pytest

from dimflow.llm import collision_search


def recall(spark, vectors, k=20):
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in collision_search.near_embeddings(frame, every=20, k=k).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, len(vectors), 20))
    found = 0
    for q, ranks in got.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        assert sorted(ranks) == list(range(1, k + 1))
        listed = [ranks[i] for i in sorted(ranks)]
        assert listed == sorted(listed, key=lambda pair: (-pair[1], pair[0]))
        assert all(abs(scores[i] - s) < 1e-9 for i, s in listed)
        found += sum(s >= np.sort(scores)[-k] - 1e-9 for _, s in listed)
    return found / (k * len(got))


@pytest.mark.parametrize("kind", ["spread", "clusters", "lengths", "equal"])
def test_nearly_all_neighbours_are_found(spark, monkeypatch, kind):
    # Several shards and blocks of queries.
    monkeypatch.setattr(collision_search, "SHARD_ROWS", 700)
    monkeypatch.setattr(collision_search, "QUERY_ROWS", 60)
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((2000, 24))
    if kind == "clusters":
        vectors = vectors[rng.integers(0, 40, 2000)] + 0.1 * vectors
    if kind == "equal":
        vectors[rng.permutation(2000)[:900]] = vectors[0]
    if kind != "lengths":
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    assert recall(spark, vectors) >= 0.9


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.5, 0.5]), (20, None), (3, [None, 1.0]), (40, [float("nan"), 1.0]),
            (60, [0.0, 0.0]), (5, [float("inf")]), (80, []), (None, [2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS row", "2 AS shard")
    got = sorted(map(tuple, collision_search.near_embeddings(frame).collect()), key=repr)
    one = [(0, 1, None, 2.0), (0, 2, 0, 1.0), (0, 3, 1, 0.5)]
    assert got == sorted(one * 2, key=repr)
    assert collision_search.near_embeddings(frame.limit(0)).count() == 0
    assert collision_search.near_embeddings(frame.where("vec_id = 1").selectExpr("20L AS vec_id", "embedding")).count() == 0
