"""Remove lines that nearly repeat a line elsewhere in the corpus.

Normalised lines get MinHash fingerprints of their character sequences. Lines
that agree in one band of their fingerprints are candidates, and those that also
pass an edit distance check are linked. Of each connected group, the first
occurrence stays.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.graph import components
from dimflow.llm.storage import numbered, stored

MIN_SIMILARITY = 0.8
GRAM_CHARS = 6
SHORT_CHARS, SHORT_GRAM_CHARS = 50, 3  # one changed word touches most longer sequences of a short line
BANDS, BAND_HASHES = 16, 4  # more bands find more similar lines, more hashes in each make fewer other candidates
LINES_AT_ONCE = 256  # so that their hashes stay in the processor's cache
_random = random.Random(1)
NUMBERS = np.array([_random.getrandbits(64) - (1 << 63) for _ in range(BANDS * BAND_HASHES)])


def normalised(line: Column) -> Column:
    """Lower case, with single spaces for white space and ASCII punctuation."""
    other = r"\x00-\x1F\x21-\x2F\x3A-\x60\x7B-\x7F"
    # Single spaces, the usual case, don't match and stay as they are.
    return F.trim(F.regexp_replace(F.lower(line), rf"[{other}][ {other}]*| [ {other}]+", " "))


def compared_as(line: Column) -> Column:
    """The normalised line, or its signs if it has nothing else; empty only for white space."""
    both = F.array(F.struct(line.alias("line"), normalised(line).alias("text")))
    return F.transform(both, lambda x: F.when(x["text"] != "", x["text"]).otherwise(F.regexp_replace(x["line"], r"\s+", "")))[0]


def fingerprints(hashes: pa.ListArray) -> np.ndarray:
    """For each list of hashes and each of the fixed numbers, the smallest exclusive or of the two."""
    values, starts = hashes.flatten().to_numpy(), hashes.offsets.to_numpy()
    starts = starts[:-1] - starts[0]
    return np.column_stack([np.minimum.reduceat(values ^ number, starts) for number in NUMBERS])


def _with_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, LINES_AT_ONCE):
            part = batch.slice(start, LINES_AT_ONCE)
            prints = pa.array(fingerprints(part["hashes"]).ravel())
            prints = pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * len(NUMBERS), prints)
            yield pa.RecordBatch.from_arrays([part["id"], part["count"], prints], ["id", "count", "prints"])


def buckets(lines: DataFrame, gram_chars: int) -> DataFrame:
    """``id``, ``count`` and ``bucket``: one row for each band of a line's fingerprint.

    A fingerprint holds, for each of many fixed numbers, the hash of a character
    sequence that is closest to it by exclusive or. Two lines agree there as
    often as they share sequences.
    """
    grams = F.when(F.length("text") <= gram_chars, F.array("text")).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{gram_chars}}}))"), F.lit(1)))
    prints = lines.select("id", "count", F.transform(grams, lambda gram: F.xxhash64(gram)).alias("hashes")).mapInArrow(
        _with_fingerprints, "id long, count long, prints array<long>")
    bands = [F.xxhash64(F.lit(gram_chars), F.lit(band), *(F.col("prints")[band * BAND_HASHES + i] for i in range(BAND_HASHES)))
             for band in range(BANDS)]
    return prints.select("id", "count", F.explode(F.array(*bands)).alias("bucket"))


def similar_lines(lines: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar lines among candidates.

    Within a bucket, every line is compared with the most frequent one, which
    is usually what the others were copied from. After that, only lines of a
    bucket that no links connect yet are compared with each other, so a large
    group of near-copies costs a few comparisons for each.
    """
    found = buckets(lines, GRAM_CHARS).union(buckets(lines.where(F.length("text") <= SHORT_CHARS), SHORT_GRAM_CHARS))
    # Most buckets hold one line and are left out before lines are put together.
    found = found.repartition("bucket")
    shared = (found.groupBy("bucket").agg(F.max("count").alias("most"), F.min("id").alias("low"), F.max("id").alias("high"))
              .where("low != high").select("bucket", "most"))
    first = F.min(F.when(F.col("count") == F.col("most"), F.col("id"))).over(Window.partitionBy("bucket"))
    members = stored(found.join(shared.hint("shuffle_hash"), "bucket").select("bucket", "id", first.alias("first")), "line-buckets")
    texts = lines.select("id", "text")
    close = stored(_alike(
        members.where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct(),
        texts, min_similarity), "line-links")
    roots = components(close)
    root_of = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
    rest = (members.where("id != first").join(root_of("id"), "id", "left").join(root_of("first"), "first", "left")
            .select("bucket", "id", F.coalesce("id_root", "id").alias("root"), F.coalesce("first_root", "first").alias("first_root")))
    apart = rest.where("root != first_root").select("bucket", F.col("id").alias("a"), F.col("root").alias("a_root"))
    others = (apart.join(rest.select("bucket", F.col("id").alias("b"), F.col("root").alias("b_root")), "bucket")
              .where("a_root != b_root").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return close.union(_alike(others, texts, min_similarity))


def _alike(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs whose edit distance is at most the allowed share of the longer text."""
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b"))
    allowed = F.floor(F.greatest(F.length("left"), F.length("right")) * (1 - min_similarity) + 1e-9).cast("int")
    different = F.transform(F.transform(F.array(F.struct("left", "right")), _after_common_start), _after_common_start)
    distance = F.transform(different, lambda p: F.call_function("levenshtein", p["left"], p["right"], F.col("allowed")))[0]
    return (both.withColumn("allowed", allowed)
            .where(F.abs(F.length("left") - F.length("right")) <= F.col("allowed"))
            .where(distance >= 0).select("a", "b"))


def _after_common_start(pair: Column) -> Column:
    """Both texts backwards, without the characters that they start with in common.

    What two texts start or end with in common doesn't change their edit
    distance, which takes time in proportion to the square of the length.
    """
    left, right = pair["left"], pair["right"]
    same = lambda n, step: (n + step <= F.octet_length(left)) & (F.substr(left, n + 1, step) == F.substr(right, n + 1, step))
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(30))))
    return F.aggregate(
        steps, F.lit(0), lambda n, step: F.when(same(n, step), n + step).otherwise(n),
        lambda n: F.struct(F.reverse(F.substr(left, n + 1)).alias("left"), F.reverse(F.substr(right, n + 1)).alias("right")))


def repeated_lines(docs: DataFrame, row: str, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``row`` and ``lines``: places of the lines to remove from each document.

    Only empty lines and white space always stay.
    """
    texts = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), compared_as)
    lines = (docs.select(F.col(row).alias("row"), F.posexplode(texts).alias("line", "text"))
             .where("text != ''").withColumn("id", F.xxhash64("text")))
    distinct = stored(lines.groupBy("id", "text").count(), "distinct-lines")
    roots = components(similar_lines(distinct, min_similarity)).withColumnRenamed("node", "id")
    places = stored(
        lines.select("row", "line", "id").join(roots, "id", "left")
        .select("row", "line", F.coalesce("root", "id").alias("root")), "line-places")
    firsts = places.groupBy("root").agg(F.min(F.struct("row", "line")).alias("first"))
    return (places.join(firsts, "root").where(F.struct("row", "line") != F.col("first"))
            .groupBy("row").agg(F.sort_array(F.collect_list("line")).alias("lines")))


def drop_repeated_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and the places of
    those lines, counted from 0, in ``removed_lines``.

    Each document stays, even if no line is left. Null texts are empty.
    """
    rows, row = numbered(docs)
    repeated = repeated_lines(rows, row, min_similarity).withColumnRenamed("row", row)
    removed = F.coalesce("lines", F.array().cast("array<int>"))
    text = F.array_join(F.filter(
        F.split(F.coalesce("text", F.lit("")), "\n"), lambda _, i: ~F.array_contains(removed, i)), "\n")
    return rows.join(repeated, row, "left").select(
        *(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns), removed.alias("removed_lines"))


def line_report(documents: DataFrame) -> DataFrame:
    """Every document's text without repeated lines, and what was removed."""
    return drop_repeated_lines(documents.select("doc_id", "text")).select(
        "doc_id", F.size("removed_lines").cast("long").alias("n_removed"), "removed_lines", "text")
