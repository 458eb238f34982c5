"""Drawing by target weights against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from dimflow.llm import target_sample


def phrases(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(docs, target, sample):
    bucket = lambda phrase: zlib.crc32(phrase.encode()) % sample.buckets
    s = Counter(bucket(p) for _, text in docs for p in phrases(text)[1])
    t = Counter(bucket(p) for text in target for p in phrases(text)[1])
    all_s, all_t = sum(s.values()) + sample.buckets, sum(t.values()) + sample.buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    rows = []
    for doc_id, text in docs:
        n, found = phrases(text)
        h = int(hashlib.sha256(f"{sample.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(p)) for p in found)
        rows.append((doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= sample.min_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[:sample.percent * len(able) // 100])}
    return sorted((*r, rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("accuracy", [10_000, 3])
def test_draw_equals_plain_python(spark, documents, accuracy):
    rng = random.Random(4)
    vocabulary = [*"abcdefghijklmnop", "Éa", "don't", "X-ray", "naïve", "7"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(700)] + [(900, None), (901, "")]
    target = [" ".join(rng.choices(vocabulary[:6], k=30)) for _ in range(20)] + [None]
    sample = target_sample.TargetSample(percent=20, buckets=50, accuracy=accuracy)
    got = target_sample.target_scores(documents(docs), spark.createDataFrame([(t,) for t in target], "text string"), sample)
    assert sorted(map(tuple, got.collect())) == expected(docs, target, sample)


@pytest.mark.parametrize("count", [0, 1, 399, 400, 401, 900, 999, 1000, 2000])
def test_ties_at_the_cutoff(spark, count):
    # One score holds more than half of all rows.
    scores = [(i, i, 5 if 400 <= i < 950 else 1000 - i) for i in range(1000)]
    frame = spark.createDataFrame(scores, "row long, doc_id long, score long")
    want = sorted(scores, key=lambda r: (-r[2], r[1]))[:count]
    got = target_sample.highest(frame, count, accuracy=100)
    assert sorted(r.doc_id for r in got.collect()) == sorted(r[1] for r in want)


def test_empty_tables_and_repeated_ids(spark, documents):
    text = "word " * 25
    nothing = spark.createDataFrame([], "text string")
    docs = documents([(7, text)] * 40 + [(None, text), (None, None)])
    got = target_sample.target_sample_report(docs, nothing).collect()
    assert sorted(r.rank for r in got if r.rank) == [1, 2] and len(got) == 42
    assert target_sample.target_sample_report(docs.limit(0), nothing).count() == 0
