"""Draw the documents that look most like a target text collection.

Phrases of one to three words are hashed into buckets. A bucket's gain is the
logarithm of how much more frequent it is in the target than in all documents;
a document's weight is the sum over its phrases. Adding Gumbel noise to the
weights and taking the highest sums draws without replacement, in proportion to
the exponential of the weight.

The number of documents to draw is a share of all, so the lowest score drawn
isn't known beforehand. A quantile sketch brackets it, exact counts outside the
bracket tell whether it holds, and only the scores in the bracket are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.storage import stored
from dimflow.llm.words import plain_words


@dataclass(frozen=True)
class TargetSample:
    """What to draw. ``percent`` is of the documents with ``min_words`` or more."""

    percent: int = 5
    min_words: int = 20
    buckets: int = 10_000
    seed: int = 42
    accuracy: int = 10_000  # of the quantile sketch: rank errors are up to 1/accuracy of all


def phrase_buckets(text: str | None, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every phrase of one to three words."""
    words = plain_words(text)
    # A checksum goes on where the one of the words before it stopped.
    spaced = [b" " + word for word in words]
    one = list(map(crc32, words))
    two = list(map(crc32, spaced[1:], one))
    three = list(map(crc32, spaced[2:], two))
    return len(words), np.array(one + two + three, np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """``bucket`` and how many phrases of all texts fall into it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(phrase_buckets(text.as_py(), buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "phrases": total[used]})

    counted = texts.select("text").mapInArrow(count, "bucket long, phrases long")
    return counted.groupBy("bucket").agg(F.sum("phrases").alias("phrases"))


def bucket_gains(source: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Gain of each bucket, in thousandths."""
    every = source.sparkSession.range(buckets).select(F.col("id").alias("bucket"))
    counts = (every.join(bucket_counts(source, buckets).withColumnRenamed("phrases", "s"), "bucket", "left")
              .join(bucket_counts(target, buckets).withColumnRenamed("phrases", "t"), "bucket", "left").fillna(0))
    # One row for each bucket, whatever the size of the tables.
    rows = counts.orderBy("bucket").select("s", "t").toPandas().to_numpy(np.float64)
    s, t = rows.T
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (phrases) and ``weight``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [phrase_buckets(text.as_py(), len(gains)) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n for n, _ in found], pa.int64()),
                 pa.array([len(b) for _, b in found], pa.int64()),
                 pa.array([int(gains[b].sum()) for _, b in found], pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise in thousandths that depends only on the document's id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(even)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """A stored copy of ``rows`` with ``rank`` from 1 in the given order.

    Ranges of rows are sorted by different tasks; the rows in the ranges before
    its own are added to a row's place in its range.
    """
    placed = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("*", F.monotonically_increasing_id().alias("_place")), "ranges")
    part, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    # One row for each range.
    sizes = sorted(map(tuple, placed.groupBy(part.alias("part")).count().collect()))
    before = np.cumsum([0] + [n for _, n in sizes]).tolist()
    offsets = rows.sparkSession.createDataFrame(
        [(p, b) for (p, _), b in zip(sizes, before)], "_part long, _before long")
    return (placed.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn("rank", F.col("_before") + place + 1).drop("_place", "_part", "_before"))


def highest(scored: DataFrame, count: int, accuracy: int) -> DataFrame:
    """The ``count`` rows with the highest ``score``, ties to the smaller
    ``doc_id`` (null last), then to the smaller ``row``."""
    order = F.desc("score"), F.col("doc_id").asc_nulls_last(), F.col("row")
    total = scored.count()
    if count >= total or count < 1:
        return scored.where(F.lit(count >= 1))
    share, width = 1 - count / total, 2 / accuracy
    while True:
        low, high = scored.agg(F.percentile_approx(
            "score", [max(share - width, 0.0), min(share + width, 1.0)], accuracy)).first()[0]
        above, least = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < count <= least:
            break
        width *= 4      # at last the bracket has all scores
    inside = ranked(scored.where(F.col("score").between(low, high)), *order).where(F.col("rank") <= count - above)
    return scored.where(F.col("score") > high).unionByName(inside.drop("rank"))


def target_scores(docs: DataFrame, target: DataFrame, sample: TargetSample = TargetSample()) -> DataFrame:
    """Weight, score and, if it is drawn, rank of every document.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Null is a text
    without words; texts without words weigh 0. Documents with equal ids get
    equal noise and are drawn apart. Returns ``doc_id``, ``n_words``,
    ``n_features``, ``weight``, ``score`` and ``rank``, one row per document.
    """
    gains = bucket_gains(docs, target, sample.buckets)
    scored = stored(
        document_weights(docs, gains)
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), sample.seed))
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    able = scored.where(F.col("n_words") >= sample.min_words).select("row", "doc_id", "score")
    drawn = highest(able, sample.percent * able.count() // 100, sample.accuracy)
    ranks = ranked(drawn, F.desc("score"), F.col("doc_id").asc_nulls_last(), F.col("row")).select("row", "rank")
    return scored.join(ranks, "row", "left").drop("row")


def target_sample_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    return target_scores(documents, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
