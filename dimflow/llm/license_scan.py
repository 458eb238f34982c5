"""Find licence wording in texts.

All templates form one suffix automaton. A text streams through it once, which
gives the longest match with any template at every word. A template that holds
only a part of such a match is credited with that part. Long matches that
follow each other in text and template are chained into spans, and a span
counts if it covers enough of its template.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.license_templates import PHRASES, TEMPLATES
from dimflow.llm.words import plain_words


@dataclass(frozen=True)
class Scan:
    """``min_words`` is the shortest match that counts for a template,
    ``max_gap`` the most words between two matches of one span."""

    min_words: int = 3
    max_gap: int = 8
    min_coverage: float = 0.75


class TemplateAutomaton:
    """Generalised suffix automaton of the words of phrases and templates.

    State 0 is the start. A state stands for runs of words that end at the
    same places of the templates; ``longest`` is the length of the longest
    such run and ``suffix`` the state of the next shorter ones.
    """

    def __init__(self, phrases: dict[str, str], templates: Iterable[tuple[str, str]], scan: Scan = Scan()):
        self.scan = scan
        self.steps: list[dict[bytes, int]] = [{}]
        self.longest, self.suffix = [0], [0]
        self.phrases = [(label, plain_words(text)) for text, label in phrases.items()]
        self.templates = [(label, plain_words(text)) for label, text in templates]
        ends = [self._add(words)[-1] for _, words in self.phrases]
        paths = [self._add(words) for _, words in self.templates]
        # A state can have been split since, so paths are walked once more.
        ends = [self._walk(words)[-1] for _, words in self.phrases]
        self.phrases_at: list[list[int]] = [[] for _ in self.steps]
        for number, state in enumerate(ends):
            self.phrases_at[state].append(number)
        self.places: list[list[tuple[int, int]]] = [[] for _ in self.steps]
        for number, (_, words) in enumerate(self.templates):
            for end, state in enumerate(self._walk(words), 1):
                while self.longest[state] >= scan.min_words:
                    self.places[state].append((number, end))
                    state = self.suffix[state]
        self.holders = [frozenset(number for number, _ in places) for places in self.places]
        self.complete_at: list[list[int]] = [[] for _ in self.steps]
        for number, (_, words) in enumerate(self.templates):
            if len(words) >= scan.min_words:
                self.complete_at[self._walk(words)[-1]].append(number)

    def _add(self, words: list[bytes]) -> list[int]:
        state, path = 0, []
        for word in words:
            state = self._extend(state, word)
            path.append(state)
        return path

    def _extend(self, last: int, word: bytes) -> int:
        there = self.steps[last].get(word)
        if there is not None:
            return there if self.longest[there] == self.longest[last] + 1 else self._split(last, word, there)
        state = self._new(self.longest[last] + 1, {})
        while word not in self.steps[last]:
            self.steps[last][word] = state
            if last == 0:
                return state  # its suffix is the start
            last = self.suffix[last]
        there = self.steps[last][word]
        self.suffix[state] = there if self.longest[there] == self.longest[last] + 1 else self._split(last, word, there)
        return state

    def _split(self, last: int, word: bytes, state: int) -> int:
        """Part the runs of ``state`` that are reached from ``last`` from the longer ones."""
        short = self._new(self.longest[last] + 1, dict(self.steps[state]))
        self.suffix[short], self.suffix[state] = self.suffix[state], short
        while self.steps[last].get(word) == state:
            self.steps[last][word] = short
            if last == 0:
                break
            last = self.suffix[last]
        return short

    def _new(self, longest: int, steps: dict[bytes, int]) -> int:
        self.steps.append(steps)
        self.longest.append(longest)
        self.suffix.append(0)
        return len(self.steps) - 1

    def _walk(self, words: list[bytes]) -> list[int]:
        state, path = 0, []
        for word in words:
            state = self.steps[state][word]
            path.append(state)
        return path

    def scan_words(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """Places of phrases as (label, first word), and template spans as
        (label, first word, end, share of the template that is covered)."""
        steps, longest, suffix, holders = self.steps, self.longest, self.suffix, self.holders
        found, matches = [], []
        state = length = 0
        for at, word in enumerate(words):
            there = steps[state].get(word)
            if there is None:
                if state == 0:
                    continue
                if length >= self.scan.min_words:
                    matches.append((at - length, length, state, holders[state]))
                while there is None and state:
                    state = suffix[state]
                    there = steps[state].get(word)
                length = longest[state]
                if there is None:
                    continue
            elif length >= self.scan.min_words and len(holders[there]) < len(holders[state]):
                # Some templates end here or go on with another word.
                matches.append((at - length, length, state, holders[state] - holders[there]))
            state, length = there, length + 1
            ending = state if length == longest[state] else suffix[state]
            while ending:
                for number in self.phrases_at[ending]:
                    label, phrase = self.phrases[number]
                    found.append((label, at + 1 - len(phrase)))
                for number in self.complete_at[ending]:
                    size = len(self.templates[number][1])
                    if size < length:  # it began after the match did, so the match isn't its own
                        matches.append((at + 1 - size, size, ending, {number}))
                ending = suffix[ending]
        if length >= self.scan.min_words:
            matches.append((len(words) - length, length, state, holders[state]))
        return found, self._chained(matches)

    def _chained(self, matches: list[tuple[int, int, int, Set[int]]]) -> list[tuple[str, int, int, float]]:
        """Join matches (first word, length, state, templates) that go on in the same template."""
        spans, opened = [], {}
        for start, length, state, numbers in matches:
            ends: dict[int, list[int]] = {}
            for number, end in self.places[state]:
                if number in numbers:
                    ends.setdefault(number, []).append(end)
            for number, possible in ends.items():
                span = opened.get(number)
                if span and start - span["end"] <= self.scan.max_gap:
                    # Words that the span already has, in text or template, count once.
                    onward = [e for e in possible if e > span["template_end"]]
                    if onward:
                        end = min(onward)
                        span["covered"] += min(length, end - span["template_end"], start + length - span["end"])
                        span["end"], span["template_end"] = start + length, end
                        continue
                if span:
                    spans.append(span)
                opened[number] = {"template": number, "start": start, "end": start + length,
                                  "template_end": min(possible), "covered": length}
        return sorted(
            (self.templates[s["template"]][0], s["start"], s["end"], s["covered"] / len(self.templates[s["template"]][1]))
            for s in [*spans, *opened.values()])


def license_spans(docs: DataFrame, automaton: TemplateAutomaton | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``spans`` of every document.

    ``docs`` has ``doc_id`` and ``text``; null is the empty text. ``phrases``
    has the label and first word of each place of a phrase. ``spans`` has
    label, first word, end and coverage of every chain of template matches,
    also of those that cover too little to count as that licence.
    """
    automaton = automaton or TemplateAutomaton(PHRASES, TEMPLATES)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, phrases, spans = [], [], []
            for text in batch["text"]:
                words = plain_words(text)
                places, chains = automaton.scan_words(words)
                sizes.append(len(words))
                phrases.append([dict(zip(("label", "start"), p)) for p in places])
                spans.append([dict(zip(("label", "start", "end", "coverage"), c)) for c in chains])
            yield batch[["doc_id"]].assign(n_words=sizes, phrases=phrases, spans=spans)

    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, phrases array<struct<label string, start long>>, "
              "spans array<struct<label string, start long, end long, coverage double>>")


def license_report(documents: DataFrame, min_coverage: float = Scan.min_coverage) -> DataFrame:
    """Licence labels of every document. ``score`` is 1 where a phrase is
    found, else the largest share of a template that the text covers."""
    found = license_spans(documents)
    starts = F.transform("phrases", lambda p: p["start"])
    base = F.transform("phrases", lambda p: p["label"])
    covered = F.transform(F.filter("spans", lambda s: s["coverage"] >= min_coverage), lambda s: s["label"])
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(base).alias("base_labels"), names(F.concat(base, covered)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(best, F.lit(1.0))).alias("score"), "spans")
