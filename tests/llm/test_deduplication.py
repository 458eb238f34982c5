"""Exact, near and line deduplication against plain Python on made-up texts."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from dimflow.llm import exact_dedup, fuzzy_lines, simhash_dedup
from dimflow.llm.graph import components

ODD = [(1, None), (2, ""), (3, "Same"), (3, "same"), (None, "SAME"), (4, "É"), (5, "é"), (6, "x" * 40_000), (7, "X" * 40_000),
       (8, "x" * 39_999 + "y"), (9, "same"), (9, "same")]


def ascii_lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def groups(pairs):
    """Members of each group as sorted lists."""
    found = {}
    for key, member in pairs:
        found.setdefault(key, []).append(member)
    return sorted(sorted(g, key=repr) for g in found.values())


def test_documents_are_equal_exactly_if_their_texts_are(spark, documents):
    docs = documents(ODD).withColumn("number", F.monotonically_increasing_id())
    got = exact_dedup.exact_groups(docs, F.col("number"), block_bytes=64).collect()
    text_of = {r.number: ascii_lower(r.text) for r in docs.collect()}
    assert len(got) == len(ODD)
    sizes = {}
    for text in text_of.values():
        sizes[text] = sizes.get(text, 0) + 1
    assert all(r.group_size == sizes[text_of[r.row]] for r in got)
    assert sorted(text_of[r.row] for r in got if r.kept) == sorted(sizes)
    assert {r.keep_id for r in got if text_of[r.row] == "same"} == {9}


def test_dropping_copies_keeps_columns_and_the_largest_id(documents):
    docs = documents(ODD)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 7, 8, 9]
    assert exact_dedup.drop_exact_copies(docs.limit(0)).count() == 0


def test_close_fingerprints_are_connected_as_by_brute_force(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for p in list(prints):
        for _ in range(6):
            p ^= 1 << rng.randrange(64)
            prints.add(p)
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    frame = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    for distance in (1, 2, 3):
        links = simhash_dedup.close_links(frame, distance)
        root = {r.node: r.root for r in components(links).collect()}
        got = groups((root.get(v, v), v) for v in signed.values())
        parent = {p: p for p in prints}

        def top(p):
            while parent[p] != p:
                p = parent[p]
            return p

        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance:
                    parent[top(a)] = top(b)
        assert got == groups((top(p), signed[p]) for p in prints)


def test_near_duplicate_groups_of_odd_documents(documents):
    got = simhash_dedup.near_duplicate_report(documents(ODD)).collect()
    assert len(got) == len(ODD)
    assert {r.component_id for r in got if r.fingerprint == "0" * 16} == {1}
    kept = simhash_dedup.drop_near_duplicates(documents(ODD))
    assert kept.count() == len({r.component_id for r in got})
    assert simhash_dedup.drop_near_duplicates(documents([])).count() == 0


def test_lines_that_nearly_repeat_go_once(documents):
    line = "the quick brown foxes jumped over seventeen sleeping dogs near the riverside yesterday"
    texts = [(1, f"{line}\nshort\nown words that no other document in this small table has"), (2, f"Title\n{line.upper()}!"),
             (3, f"{line.replace('the quick', 'our quick')}\nshort"), (4, None), (5, ""), (5, "short")]
    got = {(r.doc_id, r.text) for r in fuzzy_lines.line_report(documents(texts)).collect()}
    assert got == {(1, texts[0][1]), (2, "Title"), (3, ""), (4, ""), (5, "")}


def test_short_lines_repeat_too(documents):
    texts = [(1, "Read more\n\n---\nOK\n}"), (2, "read more!\n\n---\nok\nNo"), (3, "日本\nno"), (4, "日本")]
    got = {r.doc_id: r.removed_lines for r in fuzzy_lines.line_report(documents(texts)).collect()}
    assert got == {1: [], 2: [0, 2, 3], 3: [1], 4: [0]}


def test_lines_with_a_changed_long_word_are_found(documents):
    # Made-up lines; each differs from its copy in one long word.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(5, 9)))
    lines = [[word() for _ in range(14)] for _ in range(60)]
    texts = [(i, " ".join(words)) for i, words in enumerate(lines)]
    texts += [(100 + i, " ".join(words[:i % 14] + [word()] + words[i % 14 + 1:])) for i, words in enumerate(lines)]
    got = {r.doc_id: r.n_removed for r in fuzzy_lines.line_report(documents(texts)).collect()}
    assert got == {i: int(i >= 100) for i, _ in texts}


def test_fingerprints_hold_the_closest_hashes():
    hashes = [[5, -7, 1 << 40], [0], [3, 3, -(1 << 63)]]
    got = fuzzy_lines.fingerprints(pa.array([[1], *hashes]).slice(1))
    assert got.tolist() == [[min(h ^ int(number) for h in line) for number in fuzzy_lines.NUMBERS] for line in hashes]


def test_long_lines_are_compared_as_a_whole(documents):
    # Made-up lines of over 500 characters: a copy with a word more at its start,
    # and one that puts together the halves of two others.
    rng = random.Random(4)
    a, b = ([("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))) for _ in range(130)] for _ in range(2))
    texts = [(1, " ".join(a)), (2, " ".join(b)), (3, " ".join(["inserted", *a])), (4, " ".join(a[:65] + b[65:]))]
    got = {r.doc_id: r.n_removed for r in fuzzy_lines.line_report(documents(texts)).collect()}
    assert got == {1: 0, 2: 0, 3: 1, 4: 0}
