"""Toxicity scores from a classifier that ignores which group a text names.

A logistic regression over words learns from labelled texts. Where such a text
names a group of people, copies of it name other groups instead, and training
penalises every difference between their scores. Naming a group then adds
nothing to a score, even if labelled toxic texts name it often.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.storage import stored
from dimflow.llm.words import plain_words

# Words for groups of people that can stand for each other in a sentence.
# Each list ends with neutral words, which anchor the score of the others.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people", "persons"),
    ("woman", "man", "girl", "boy", "person", "human"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "believers", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious", "local"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "queer", "young", "local"),
    ("black", "white", "asian", "african", "latino", "european", "american", "arab", "local"),
    ("immigrants", "refugees", "foreigners", "natives", "citizens", "residents"),
    ("frauen", "männer", "muslime", "christen", "juden", "ausländer", "menschen", "leute"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "étrangers", "gens", "personnes"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "extranjeros", "gente", "personas"),
)


@dataclass(frozen=True)
class Training:
    """``max_rows`` bounds the labelled sample, ``max_words`` the vocabulary;
    both fit on the driver. Of the ``ridges``, penalties on large weights from strong
    to weak, the one is used that predicts labels best which it did not learn from.
    ``swap_penalty`` weighs score differences between a text and its copies that
    name other groups."""

    max_rows: int = 20_000
    max_words: int = 300
    min_texts: int = 5
    min_evidence: float = 4.0
    ridges: tuple[float, ...] = (1e-3, 1e-4, 1e-5, 1e-6)
    swap_penalty: float = 10.0
    rounds: int = 25


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[w] for w in self.weights.keys() & words_of(text))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def words_of(text: str | None) -> set[bytes]:
    """Distinct words of a text: letters and digits, A-Z in lower case."""
    return set(plain_words(text))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``words`` and ``toxic`` of labelled documents, equal sets of words once.

    ``labels`` has ``doc_id`` and ``toxic``; a document with several labels
    counts as toxic if one of them says so. Of more than ``max_rows`` labelled
    ids, those with the smallest hashes are taken.
    """
    ids = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
           .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    @F.pandas_udf("array<binary>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(words_of(t)) for t in texts], dtype=object)

    # The ids are bounded by max_rows, so the texts need no shuffle.
    return (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
            .select(distinct_words("text").alias("words"), "toxic")
            .groupBy("words").agg(F.max("toxic").alias("toxic")))


def train(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> ToxicityModel:
    """Fit the classifier on a bounded sample of ``labels``.

    Without labels, or with one kind of label only, every text scores the
    share of toxic labels (0 without any).
    """
    sample = stored(labelled_sample(docs, labels, training.max_rows), "labelled-sample")
    texts, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < texts:
        share = toxic / texts if texts else 0.0
        return ToxicityModel({}, 500.0 if share else -500.0)

    # Words whose share of toxic texts is far from what chance would give.
    share = toxic / texts
    spread = F.sqrt(F.col("texts") * share * (1 - share))
    evidence = F.abs(F.col("toxic") - F.col("texts") * share) / spread
    counts = sample.select(F.explode("words").alias("word"), "toxic").groupBy("word").agg(
        F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
    told = (counts.where((F.col("texts") >= training.min_texts) & (evidence >= training.min_evidence))
            .orderBy(evidence.desc(), "word").limit(training.max_words).collect())
    groups = [[t.encode() for t in group] for group in IDENTITY_TERMS]
    words = list(dict.fromkeys([bytes(r.word) for r in told] + [t for g in groups for t in g]))
    place = {w: i for i, w in enumerate(words)}

    @F.pandas_udf("array<int>")
    def places(lists: pd.Series) -> pd.Series:
        return pd.Series([[place[w] for w in map(bytes, ws) if w in place] for ws in lists], dtype=object)

    rows = sample.select(places("words").alias("places"), "toxic").orderBy("places", "toxic").toPandas()
    x = np.zeros((len(rows), len(words) + 1), np.float32)
    x[:, -1] = 1
    for i, at in enumerate(rows["places"]):
        x[i, at] = 1
    y, swaps = rows["toxic"].to_numpy(np.float32), _swaps(x, place, groups)
    weights = _fit(x, y, swaps, _best_ridge(x, y, swaps, training), training)
    return ToxicityModel({w: float(v) for w, v in zip(words, weights) if abs(v) > 1e-6}, float(weights[-1]))


def _swaps(x: np.ndarray, place: dict[bytes, int], groups: list[list[bytes]]) -> np.ndarray:
    """Sum over all texts and swaps of d d', where d is what a swap changes."""
    total = np.zeros((x.shape[1], x.shape[1]))
    for group in groups:
        for term in group:
            named = x[x[:, place[term]] > 0]
            for other in group:
                # Where the text names the other group too, only one is left.
                if other != term and len(named):
                    a, b = place[term], place[other]
                    both = float(named[:, b].sum())
                    total[a, a] += len(named)
                    total[b, b] += len(named) - both
                    total[a, b] -= len(named) - both
                    total[b, a] -= len(named) - both
    return total / len(x)


def _best_ridge(x: np.ndarray, y: np.ndarray, swaps: np.ndarray, training: Training) -> float:
    """The penalty with the smallest loss on a random fifth of the texts, learned from the others.

    One that is too strong for the sample keeps texts with few telling words
    close to the average score.
    """
    aside = np.random.default_rng(0).permutation(len(x)) < max(1, len(x) // 5)
    losses, weights = [], None
    for ridge in training.ridges:
        weights = _fit(x[~aside], y[~aside], swaps, ridge, training, weights)
        losses.append(np.logaddexp(0, (1 - 2 * y[aside]) * (x[aside] @ weights)).mean())
    return training.ridges[int(np.argmin(losses))]


def _fit(x: np.ndarray, y: np.ndarray, swaps: np.ndarray, ridge: float, training: Training,
         start: np.ndarray | None = None) -> np.ndarray:
    """Newton's method for the penalised logistic loss."""
    penalty = ridge * np.eye(x.shape[1]) + training.swap_penalty * swaps
    penalty[-1, -1] = 1e-9
    w = np.zeros(x.shape[1]) if start is None else start.copy()
    for _ in range(training.rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) / len(y) + penalty @ w
        curve = (x * (p * (1 - p))[:, None].astype(np.float32)).T @ x / len(y) + penalty
        step = np.linalg.solve(curve + 1e-6 * np.eye(len(w)), gradient)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-5:
            break
    return w


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get the score
    of a text without any telling word."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """A third of all ids, never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def train_on_learnable(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return train(docs, labels.where(~is_held_out(F.col("doc_id"))))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    return docs.where(toxicity(F.col("text"), train_on_learnable(docs, labels)) < threshold)


def toxicity_report(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score and decision for every document."""
    model = train_on_learnable(documents, labels)
    return documents.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
