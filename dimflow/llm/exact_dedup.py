"""Exact deduplication by naming blocks of text.

Texts are cut into blocks of a fixed number of bytes. The distinct blocks are
sorted, and a block's rank is its integer name. Then adjacent pairs of names
are named in the same way, again and again, until one name is left for every
document. Names come from comparing contents, never from trusting a hash, so
two documents have the same name exactly if their texts are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.storage import ascii_lower, numbered, stored

BLOCK_BYTES = 4096


def exact_groups(docs: DataFrame, row: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The group of equal texts that each document belongs to.

    ``docs`` has ``doc_id`` and ``text``; ``row`` is a number unique to each
    row. Texts are compared after lower-casing A-Z; null is the empty text.
    Returns ``row``, ``doc_id``, ``text_sha256`` (of the compared text),
    ``keep_id`` (largest id of the group), ``group_size`` and ``kept``. One
    row of a group is kept, also where ids repeat or are null: null ids come
    last, and of equal ids the one with the largest row number stays.
    """
    text = ascii_lower(F.col("text")).cast("binary")
    texts = docs.select(row.alias("row"), F.col("doc_id"), text.alias("text"))
    blocks = texts.select(
        "row", "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.posexplode(_blocks(F.col("text"), block_bytes)).alias("position", "block"),
    ).withColumn("place", F.xxhash64("block"))

    # Blocks are sorted by place, then content. Only where different blocks
    # share a place does the content have to come along to tell them apart.
    places = (texts.select(F.explode(_blocks(F.col("text"), block_bytes)).alias("block"))
              .groupBy(F.xxhash64("block").alias("place"))
              .agg(F.sort_array(F.collect_set("block")).alias("blocks")))
    shared = stored(
        places.where(F.size("blocks") > 1).select("place", F.posexplode("blocks").alias("order", "block")),
        "shared-places")
    pieces = stored(
        blocks.join(shared, ["place", "block"], "left").select(
            "row", "doc_id", "text_sha256", "position",
            F.col("place").alias("left"), F.coalesce("order", F.lit(0)).cast("long").alias("right")),
        "pieces")

    longest = pieces.agg(F.max("position")).first()[0] or 0
    named, level = [], 0
    while True:
        names = stored(_named(pieces), "names")
        several = names.where("position > 0").select("row").distinct()
        done = names.join(several, "row", "left_anti") if longest else names
        named.append(done.select("row", "doc_id", "text_sha256", F.lit(level).alias("level"), "name"))
        if not longest:
            break
        # Pair up neighbours; a last one without a neighbour is paired with 0.
        even = F.col("position") % 2 == 0
        pieces = (names.join(several, "row", "left_semi")
                  .groupBy("row", F.floor(F.col("position") / 2).alias("position"))
                  .agg(F.max("doc_id").alias("doc_id"), F.max("text_sha256").alias("text_sha256"),
                       F.max(F.when(even, F.col("name"))).alias("left"),
                       F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(0)).alias("right")))
        longest, level = longest // 2, level + 1

    identities = reduce(DataFrame.union, named)
    groups = identities.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("top"), F.count("*").alias("group_size"))
    return identities.join(groups, ["level", "name"]).select(
        "row", "doc_id", "text_sha256", F.col("top.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("top.row")).alias("kept"))


def _blocks(text: Column, size: int) -> Column:
    last = F.floor(F.greatest(F.octet_length(text) - 1, F.lit(0)) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text, i * size + 1, F.lit(size)))


def _named(pieces: DataFrame) -> DataFrame:
    """Give each distinct (left, right) its rank in sorted order as its name.

    The sort runs in ranges of a hash, each small enough for one task; a name
    is the number of its range and the rank within it. Every pair counts once
    before it is sorted, so frequent ones cost no more than others.
    """
    ranges = F.shiftrightunsigned(F.xxhash64("left", "right"), 48)
    order = Window.partitionBy("range").orderBy("left", "right")
    names = (pieces.select("left", "right").distinct().withColumn("range", ranges)
             .select("left", "right", (F.col("range") * F.lit(1 << 40) + F.row_number().over(order)).alias("name")))
    return pieces.join(names, ["left", "right"]).drop("left", "right")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, the one with
    the largest ``doc_id``; all columns are kept."""
    rows, row = numbered(docs)
    kept = exact_groups(rows, F.col(row)).where("kept").select(F.col("row").alias(row))
    return rows.join(kept, row, "left_semi").drop(row)


def document_copies(documents: DataFrame) -> DataFrame:
    """Report for every document which copy of its text stays."""
    return exact_groups(documents, F.monotonically_increasing_id()).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
