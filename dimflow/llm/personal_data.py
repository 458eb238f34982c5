"""Find personal data in texts.

Fixed rules find well-formed addresses and numbers. For everything that only
looks similar, generous generators propose spans, which may overlap, and
boosted trees judge them by format and context. What the rules find in one half
of all proposals teaches the trees; the other half sets a threshold for each kind
that keeps wrong spans rare.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
SCORE_STEPS = 10_000      # thresholds are multiples of one part in so many
MIN_PRECISION = 0.99

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Proposals: two parts around something like an @, and any longer number.
AT = re.compile(r"\s?(?:@|\(at\)|\[at\])\s?")
NUMBER = re.compile(r"[+(]?[0-9][0-9 ()./-]{5,40}[0-9]")
CUES = {
    "email": ("mail", "contact", "kontakt", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
}

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def known_spans(text: str) -> list[Span]:
    """Spans that pass the rules, by start and then kind, in code points.

    Matches of a kind don't overlap and are taken from left to right. One that
    fails its check is dropped, and the search goes on behind it.
    """
    found = [("email", s, e) for s, e in _emails(text)]
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @, so that long runs without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (c := text[start - 1]).isascii() and (c.isalnum() or c in "._%+-"):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def proposals(text: str) -> list[tuple[Span, list[float]]]:
    """Spans that may be personal data, with what the trees judge them by."""
    spans = []
    for m in AT.finditer(text):
        before = re.search(r"[^\s@<>()\[\]]*\Z", text[max(0, m.start() - 64):m.start()])
        after = re.match(r"[^\s@<>()\[\]]*", text[m.end():m.end() + 255])
        if before[0] and after[0]:
            spans.append(("email", m.start() - len(before[0]), m.end() + len(after[0].rstrip(".,;:!?"))))
    for m in NUMBER.finditer(text):
        spans += [(kind, *m.span()) for kind in KINDS[1:]]
    return [(span, _features(text, span)) for span in spans]


def _features(text: str, span: Span) -> list[float]:
    kind, start, end = span
    value, before = text[start:end], text[max(0, start - 30):start].lower()
    digits = "".join(c for c in value if "0" <= c <= "9")
    groups = re.findall("[0-9]+", value)
    return [
        float(KINDS.index(kind)), float(len(value)), float(len(digits)), float(len(groups)),
        float(max(map(len, groups), default=0)), float(max((min(int(g[:4]), 999) for g in groups), default=0)),
        float(value.count(".")), float(value.count(" ")), float(value.count("-")), float(value.count("/")),
        float(value.startswith("+")), float("(" in value), float(luhn(digits)) if digits else 0.0,
        float(value.rpartition("@")[2].count(".")), float(value.isascii()),
        float(any(cue in before for cue in CUES[kind])), float(before[-1:].isalnum()), float(text[end:end + 1].isalnum()),
    ]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    fields = ("kind", "start", "end")
    for batch in batches:
        known, proposed = [], []
        for text in batch["text"]:
            text = text or ""
            spans = known_spans(text)
            known.append([dict(zip(fields, s)) for s in spans])
            sure = set(spans)
            proposed.append([dict(zip(fields, s), features=f, known=s in sure) for s, f in proposals(text)])
        yield batch[["doc_id"]].assign(known=known, proposed=proposed)


def personal_data(docs: DataFrame, min_precision: float = MIN_PRECISION) -> DataFrame:
    """``doc_id``, ``known`` and ``spans`` of every document.

    ``docs`` has ``doc_id`` and ``text``; null is the empty text. ``known``
    has the spans found by rules, and ``spans`` these and all that the trees
    add; each is an array of ``kind``, ``start`` and ``end`` (exclusive, in
    code points) in order of start and kind. Added spans never overlap others.
    """
    span = "struct<kind string, start int, end int>"
    proposed = "struct<kind string, start int, end int, features array<double>, known boolean>"
    scanned = docs.select("doc_id", "text").mapInPandas(
        _scan, f"doc_id {dict(docs.dtypes)['doc_id']}, known array<{span}>, proposed array<{proposed}>")
    found = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    rows = found.select("row", F.inline("proposed")).withColumn("vector", array_to_vector("features"))
    judged = _judged(rows, min_precision)
    if judged is None:
        return found.select("doc_id", "known", F.col("known").alias("spans"))
    added = judged.groupBy("row").agg(F.collect_list(F.struct("score", "kind", "start", "end")).alias("added"))
    return found.join(added, "row", "left").select("doc_id", "known", _merged("known", "added").alias("spans"))


def _judged(rows: DataFrame, min_precision: float) -> DataFrame | None:
    """Proposals that pass the threshold of their kind, with their score."""
    examples = stored(_examples(rows), "personal-data-examples").withColumn("vector", array_to_vector("features"))
    learn, check = examples.where("teaches"), examples.where("not teaches")
    if learn.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=12, maxDepth=4, seed=1).fit(learn)
    score = vector_to_array("probability")[1]
    step = F.floor(score * SCORE_STEPS)
    # At most one row for each kind and step.
    checked = model.transform(check).groupBy("kind", step.alias("step")).agg(
        F.sum("weight").alias("all"), F.sum(F.col("weight") * F.col("label")).alias("right")).toPandas()
    limits = {kind: _threshold(part["step"].to_numpy(), part["right"].to_numpy(), part["all"].to_numpy(), min_precision)
              for kind, part in checked.groupby("kind")}
    limits = {kind: limit for kind, limit in limits.items() if limit is not None}
    if not limits:
        return None
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.col("kind")]
    return (model.transform(rows.where("not known")).withColumn("score", score)
            .where(F.floor(F.col("score") * SCORE_STEPS) >= limit).select("row", "kind", "start", "end", "score"))


def _examples(rows: DataFrame) -> DataFrame:
    """Every proposal as an example; those that the trees can't tell apart are one, with their number as ``weight``."""
    return rows.groupBy(
        "kind", "features", F.col("known").cast("int").alias("label"),
        (F.xxhash64("row", "start", "kind") % 2 == 0).alias("teaches")).agg(F.count("*").cast("double").alias("weight"))


def _threshold(steps: np.ndarray, right: np.ndarray, total: np.ndarray, min_precision: float) -> int | None:
    """Smallest score step from which on enough of the proposals are right."""
    order = np.argsort(-steps)
    good = np.flatnonzero(np.cumsum(right[order]) >= min_precision * np.cumsum(total[order]))
    return int(steps[order][good[-1]]) if len(good) else None


def _merged(known: str, added: str) -> Column:
    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def merge(sure: pd.Series, more: pd.Series) -> pd.Series:
        merged = []
        for spans, extra in zip(sure, more):
            taken = [(s["kind"], s["start"], s["end"]) for s in spans]
            best_first = sorted(extra if extra is not None else [], key=lambda s: (-s["score"], s["start"], s["kind"]))
            for s in best_first:
                if all(s["end"] <= start or end <= s["start"] for _, start, end in taken):
                    taken.append((s["kind"], s["start"], s["end"]))
            merged.append([dict(zip(("kind", "start", "end"), s)) for s in sorted(taken, key=_order)])
        return pd.Series(merged, dtype=object)

    return merge(known, added)


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts and places of personal data in every document."""
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return personal_data(documents).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written("known"), 256).alias("base_sha256"), written("spans").alias("spans"))
