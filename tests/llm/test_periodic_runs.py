"""Periodic runs against a search of every period at every word."""

import hashlib
import random

from dimflow.llm import periodic_runs


def runs_by_hand(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def texts_with_loops(seed, count):
    """Made-up texts of few words, in which phrases repeat a varying number of times."""
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 12)):
            phrase = rng.choices("abcdefgh"[:rng.randint(1, 8)], k=rng.randint(1, 9))
            words += (phrase * rng.randint(1, 9))[:rng.randint(1, 60)]
        yield words


def test_runs_equal_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_TOGETHER", 500)
    monkeypatch.setattr(periodic_runs, "CHECKS_TOGETHER", 50)
    texts = list(texts_with_loops(1, 400)) + [["a"] * 3000, ["x", "y"] * 40 + ["x"]]
    assert sum(bool(runs_by_hand(t)) for t in texts) > 100
    rows = [(i, " \t".join(t) + "\n") for i, t in enumerate(texts)]
    docs = documents(rows)
    found = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert len(found) == len(report) == len(texts)
    for i, words in enumerate(texts):
        runs = sorted(runs_by_hand(words), key=lambda r: (r[0], r[2]))
        assert [(r.start, r.length, r.period) for r in found[i].runs] == runs, words
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert found[i].collapsed == kept
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        exponent = 1000 * best[1] // best[2] if runs else None
        text = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(report[i]) == (i, len(runs), *best, exponent, *(hashlib.sha256(x.encode()).hexdigest() for x in (text, kept)))


def test_odd_texts_have_no_runs(spark, documents):
    docs = documents([(1, None), (2, ""), (3, " \n"), (None, "one"), (3, "é é é é é"), (4, "é" * 100_000)])
    assert all(r.runs == [] for r in periodic_runs.periodic_runs(docs).collect())
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
    assert periodic_runs.run_report(docs).where("runs_sha256 is null or collapsed_sha256 is null").count() == 0
