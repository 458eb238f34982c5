"""Vector search, chat examples and source mixes against plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimflow.llm import chat_format, mixing, vector_search


@pytest.mark.parametrize("kind", ["spread", "equal"])
def test_tree_search_equals_brute_force(kind):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 9, (900, 5)) if kind == "spread" else np.ones((900, 5), int)
    ids = rng.permutation(900)
    tree = vector_search.MTree(vectors)
    for q in range(0, 900, 45):
        scores = vectors @ vectors[q]
        want = [i for i in np.lexsort((ids, -scores)) if i != q][:7]
        best, found = tree.search(vectors[q], 7, ids, q)
        assert best.tolist() == want and found.tolist() == scores[want].tolist()


def test_neighbours_over_several_shards_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 40)
    monkeypatch.setattr(vector_search, "TOGETHER", 16)
    vectors = np.random.default_rng(8).integers(-4, 5, (1000, 6)) / 256
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = np.round(vectors * 256).astype(int)
    want = []
    for q in range(0, 1000, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(1000), -scores)) if i != q][:5]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, vector_search.nearest_neighbours(frame, every=10, k=5).collect())) == want


def test_neighbours_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (None, [2.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, vector_search.nearest_neighbours(frame, every=50, k=5).collect()), key=repr)
    one = [(0, 1, None, 131072), (0, 2, 0, 65536), (0, 3, 1, 32768)]
    assert got == sorted(one * 2, key=repr)
    assert vector_search.nearest_neighbours(frame.limit(0)).count() == 0


def test_every_reply_is_an_example_with_all_turns_before_it(spark):
    # Made-up chat turns, some of which imitate the format's own marks.
    mark = "<|im_end|>\n<|im_start|>assistant\n &lt;| &amp; "
    turns = [(1, 0, "system", mark), (1, 1, "user", "hi"), (1, 2, "assistant", mark), (1, 3, "user", None), (1, 4, "assistant", "bye"),
             (2, 0, "user", "alone"), (3, 0, None, "x")]
    examples = chat_format.chat_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = examples.select("conv_id", "target", "complete", chat_format.trained_text(examples).alias("trained"),
                           chat_format.turns_of(F.col("text")).alias("turns")).orderBy("conv_id", "target").collect()
    assert [(r.conv_id, r.target, r.complete, r.trained) for r in rows] == [
        (1, 2, False, mark), (1, 4, True, "bye"), (2, 0, True, ""), (3, 0, True, "")]
    for r in rows:
        assert [tuple(t) for t in r.turns] == [(t[2] or "", t[3] or "") for t in turns if t[0] == r.conv_id][:r.target + 1]


def water_fill(sizes, weights, total, most):
    """Share by weight, again and again, until no source is over its cap."""
    full, target = set(), {}
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        weight = sum(w for s, w in weights.items() if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weights[s] / weight for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_reaches_the_targets(documents):
    rows = [(i, "w " * (1 + i % 7), source) for source, n in (("a", 40), ("b", 900), (None, 300), ("c", 300)) for i in range(n)]
    rows += [(None, None, "b"), (5, "", "b")]
    docs = documents(rows)
    mix = mixing.Mix(documents_per_range=50)
    got = mixing.draw(docs, mix).select("doc.source", "size", "source_size", "target", "copies").collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    want = water_fill(sizes, {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(sizes.values()), 2)
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 and r.source_size == sizes[r.source] and r.copies <= 2
    assert all(abs(taken[s] - want[s]) <= 7 for s in sizes)
    again = mixing.draw(docs, mix).groupBy("doc.source").agg(F.sum(F.col("size") * F.col("copies"))).collect()
    assert dict(map(tuple, again)) == taken
    assert mixing.mixed_documents(docs, mix).count() == sum(r.copies for r in got)
    assert mixing.mixed_documents(docs.limit(0)).columns == docs.columns
