"""Near-duplicate documents by SimHash fingerprints.

Every fingerprint is sent to all variants of itself within half the allowed
distance. Two fingerprints within that distance always meet at some variant,
and only so many fingerprints fit around one variant, so no group grows with
the data.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.graph import components
from dimflow.llm.storage import numbered, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_CHUNK = 1 << 16


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a text's word shingles, as a signed integer.

    Words are runs without ASCII white space, A-Z in lower case. A bit is set
    if it is set in over half of the shingles' hashes; a text of fewer words
    is one shingle, and one without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    size = min(size, len(words))
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))[: len(words) - size + 1]
    ends = np.append(gaps, len(line))[size - 1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array(
            [xxhash.xxh64_intdigest(line[s:e], HASH_SEED)
             for s, e in zip(starts[at:at + _CHUNK].tolist(), ends[at:at + _CHUNK].tolist())], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<i8")[0])


def simhash_of(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """:func:`simhash` of a text column."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, size) for t in texts], dtype="int64")

    return fingerprint(text)


def close_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within the distance.

    ``prints`` has distinct values in ``fingerprint``. Any two of them that
    differ in at most ``max_distance`` bits are joined by a path of links,
    and every link is such a pair. At a variant, the fingerprints within the
    smaller half of the distance are near; all others there are close to each
    near one, so linking them to one near fingerprint is enough.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    masks = [sum(1 << b for b in bits) for n in range(far + 1) for bits in combinations(range(64), n)]
    n_near = sum(1 for m in masks if m.bit_count() <= near)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = (
        prints.select("fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("order", "mask"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
                (F.col("order") < n_near).alias("near")))
    centre = F.min(F.when(F.col("near"), F.col("fingerprint"))).over(Window.partitionBy("variant"))
    return (
        variants.select(F.col("fingerprint").alias("a"), centre.alias("b"))
        .where((F.col("a") != F.col("b"))
               & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .distinct())


def near_duplicate_groups(docs: DataFrame, row: Column, size: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    ``docs`` has ``doc_id`` and ``text``; ``row`` is a number unique to each
    row. Returns ``doc_id``, ``row``, ``fingerprint``, ``component_id`` (the
    smallest id that links reach, null only if all ids there are null) and
    ``kept``, true for one row of each group: the smallest id, then the
    smallest row number. Null and empty texts have fingerprint 0 and are
    linked like any other.
    """
    prints = stored(docs.select(row.alias("row"), "doc_id", simhash_of(F.col("text"), size).alias("fingerprint")),
                    "fingerprints")
    # Documents with the same fingerprint are one node of the graph.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))
    nodes = stored(prints.groupBy("fingerprint").agg(first.alias("first")), "fingerprint-nodes")
    roots = components(close_links(nodes.select("fingerprint"), max_distance))
    rooted = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")
    groups = rooted.groupBy("root").agg(F.min("first").alias("best"))
    labelled = rooted.join(groups, "root").select("fingerprint", "best")
    return prints.join(labelled, "fingerprint").select(
        "doc_id", "row", "fingerprint", F.col("best.doc_id").alias("component_id"),
        (F.col("row") == F.col("best.row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one
    with the smallest ``doc_id``; all columns are kept."""
    rows, row = numbered(docs)
    kept = (near_duplicate_groups(rows, F.col(row), size, max_distance)
            .where("kept").select(F.col("row").alias(row)))
    return rows.join(kept, row, "left_semi").drop(row)


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_duplicate_groups(documents, F.monotonically_increasing_id())
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
