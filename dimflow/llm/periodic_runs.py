"""Find stretches of text that repeat themselves over and over.

A run is a stretch of words in which every word equals the one a period before
it, and which can't be made longer. Runs come from broken pages, logs and loops
of a text generator; all of a run after its first period says nothing new.

Every task sorts the suffixes of its texts and has the length of the prefix that
neighbours share (the LCP). Where an LCP of d words parts an interval of
suffixes in two, each suffix of the smaller part is looked up d words ahead and
behind: if that place lies in the other part, a phrase of d words stands twice in a row
there, and the text goes on differently after it. Moved to the left as far as it
repeats, such a square becomes the run it belongs to.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6         # in a run
LEAST_PERIODS = 4       # in a run
WORDS_TOGETHER = 1 << 18    # of several texts that are searched at once
CHECKS_TOGETHER = 1 << 21   # suffixes looked up at once
RUNS = "array<struct<start long, length long, period long>>"


def repeating_parts(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks the words that can belong to a run; the others need no sorting.

    ``codes`` has the words of all texts, ``starts`` the first place of each
    word's text. After its first period, every word of a run stood at most one
    period earlier too. So for each power of two, long enough stretches of words
    that recur within it are kept, with that many words before them.
    """
    order = np.argsort(starts * (codes.max(initial=0) + 1) + codes, kind="stable")
    same = (codes[order[1:]] == codes[order[:-1]]) & (starts[order[1:]] == starts[order[:-1]])
    back = np.full(len(codes), len(codes) + 1)
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    opened = np.zeros(len(codes) + 1, int)
    reach = 1
    while reach // 2 * LEAST_PERIODS < len(codes):
        shortest = max((LEAST_PERIODS - 1) * (reach // 2 + 1), LEAST_WORDS - reach)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], back <= reach, [False]])))
        first, end = edges[::2], edges[1::2]
        long = end - first >= shortest
        np.add.at(opened, np.maximum(first[long] - reach, starts[first[long]]), 1)
        np.add.at(opened, end[long], -1)
        reach *= 2
    return np.cumsum(opened[:-1]) > 0


class SuffixArray:
    """The sorted suffixes of several stretches of words.

    ``ranks[k]`` orders the places of all words by the 2**k words that start
    there; equal ranks mean equal words. Stretches never share a rank.
    """

    def __init__(self, codes: np.ndarray, stretch: np.ndarray):
        places = np.arange(len(codes))
        self.first = np.searchsorted(stretch, stretch)
        end = np.searchsorted(stretch, stretch, side="right")
        self.ranks = [np.unique(stretch * (codes.max(initial=0) + 1) + codes, return_inverse=True)[1]]
        while self.ranks[-1].max(initial=-1) < len(codes) - 1:
            rank, later = self.ranks[-1], places + (1 << len(self.ranks) - 1)
            behind = np.where(later < end, rank[np.minimum(later, len(codes) - 1)] + 1, 0)
            self.ranks.append(np.unique(rank * (len(codes) + 1) + behind, return_inverse=True)[1])
        self.place_of = self.ranks[-1]
        self.suffixes = np.empty_like(places)
        self.suffixes[self.place_of] = places

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that the suffixes ``a`` and ``b`` have in common at their start."""
        a, b, count = a.copy(), b.copy(), np.zeros(len(a), int)
        for k in reversed(range(len(self.ranks) - 1)):
            inside = np.maximum(a, b) < len(self.place_of)
            rank = self.ranks[k]
            same = inside & (rank[np.where(inside, a, 0)] == rank[np.where(inside, b, 0)])
            for x in (a, b, count):
                x += same << k
        return count

    def shared_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words in common right before the places ``a`` < ``b`` of one stretch."""
        count = np.zeros(len(a), int)
        for k in reversed(range(len(self.ranks) - 1)):
            x = a - count - (1 << k)
            inside = x >= self.first[a]
            count += (inside & (self.ranks[k][np.where(inside, x, 0)] == self.ranks[k][np.where(inside, x + b - a, 0)])) << k
        return count


def _intervals(lcp: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place in ``lcp``, the last smaller one before it and the next
    that isn't larger: suffixes between them share at least that many words."""
    before, after, open_ = [0] * len(lcp), [len(lcp)] * len(lcp), []
    for at, value in enumerate(lcp):
        while open_ and lcp[open_[-1]] >= value:
            after[open_.pop()] = at
        before[at] = open_[-1] if open_ else 0
        open_.append(at)
    return np.array(before, int), np.array(after, int)


def runs_of(codes: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """First word, end and period of all runs, as rows in this order.

    ``codes`` are numbers of words and ``stretch`` ascending numbers of the
    stretches they are in.
    """
    array = SuffixArray(codes, stretch)
    lcp = np.concatenate([[0], array.shared(array.suffixes[:-1], array.suffixes[1:])])
    before, after = _intervals(lcp.tolist())
    parts = np.flatnonzero(lcp)     # where the words shared part two groups of suffixes
    found = [np.empty((0, 3), int)]
    checks = np.minimum(parts - before[parts], after[parts] - parts)
    for some in np.split(parts, np.flatnonzero(np.diff(np.cumsum(checks) // CHECKS_TOGETHER)) + 1):
        left, right = some - before[some], after[some] - some
        left_small = left <= right
        size = np.minimum(left, right)
        small = np.where(left_small, before[some], some)
        other = np.where(left_small, some, before[some])
        item = np.repeat(np.arange(len(some)), size)
        suffix = array.suffixes[small[item] + np.arange(len(item)) - np.repeat(np.cumsum(size) - size, size)]
        period = lcp[some][item]
        for ahead in (1, -1):
            twin = suffix + ahead * period
            inside = (twin >= 0) & (twin < len(codes))
            place = array.place_of[np.where(inside, twin, 0)] - other[item]
            square = inside & (place >= 0) & (place < np.maximum(left, right)[item])
            first, p = np.minimum(suffix, twin)[square], period[square]
            found.append(np.column_stack([first - array.shared_before(first, first + p), first + 2 * p, p]))
    runs = np.concatenate(found)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[(length >= LEAST_WORDS) & (length >= LEAST_PERIODS * runs[:, 2])]
    # A multiple of the period gives the same stretch.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.any(np.diff(runs[:, :2], axis=0, prepend=-1), axis=1)
    return runs[new]


def _search(texts: list[list[bytes]]) -> list[tuple[list[dict], bytes]]:
    """Runs, and the text without what they repeat, of each text."""
    sizes = np.array([len(words) for words in texts])
    first = np.cumsum(sizes) - sizes
    starts = np.repeat(first, sizes)
    number = defaultdict()
    number.default_factory = number.__len__
    codes = np.fromiter((number[w] for words in texts for w in words), int, len(starts))
    out = [([], b" ".join(words)) for words in texts]
    places = np.flatnonzero(repeating_parts(codes, starts))
    if not len(places):
        return out
    # Parts of different texts, and parts with other words between them, stay apart.
    apart = (np.diff(places) > 1) | (np.diff(starts[places]) > 0)
    runs = runs_of(codes[places], np.concatenate([[0], np.cumsum(apart)]))
    begin, end, period = places[runs[:, 0]], places[runs[:, 1] - 1] + 1, runs[:, 2]
    repeats = np.zeros(len(codes) + 1, int)
    np.add.at(repeats, begin + period, 1)
    np.add.at(repeats, end, -1)
    dropped = np.cumsum(repeats) > 0
    text_of = np.searchsorted(first, begin, side="right") - 1
    for text in np.unique(text_of):
        mine, at = text_of == text, first[text]
        listed = sorted(zip((begin[mine] - at).tolist(), period[mine].tolist(), (end - begin)[mine].tolist()))
        kept = [w for w, gone in zip(texts[text], dropped[at:at + sizes[text]].tolist()) if not gone]
        out[text] = [{"start": s, "length": n, "period": p} for s, p, n in listed], b" ".join(kept)
    return out


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` and the ``collapsed`` text of every document.

    ``docs`` has ``doc_id`` and ``text``; words are what white space parts, and
    null is a text without words. A run has its first word (from 0), length and
    smallest period in words; it is at least six words and four periods long.
    Runs are sorted by start, then period. ``collapsed`` joins by single spaces
    all words but those that a run holds after its first period. A text is
    searched as a whole by one task.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < len(batch):
                texts, words = [], 0
                while at + len(texts) < len(batch) and words < WORDS_TOGETHER:
                    texts.append((batch["text"][at + len(texts)].as_py() or "").encode().split())
                    words += len(texts[-1])
                found = _search(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)),
                     pa.array([runs for runs, _ in found], pa.list_(pa.struct(
                         [(name, pa.int64()) for name in ("start", "length", "period")]))),
                     pa.array([text for _, text in found], pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {dict(docs.dtypes)['doc_id']}, runs {RUNS}, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the
    collapsed text. Of equally long runs, the first with the smallest period counts."""
    # The smallest struct is the longest run: lengths are negated to sort first.
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"),
        F.lit("\n"))), "")
    return periodic_runs(documents).select("*", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.length")).alias("length"), F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
