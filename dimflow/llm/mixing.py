"""Mix documents of several sources to target shares.

Within a source, documents are drawn by weighted sampling without
replacement: each gets an exponential key divided by its quality weight, and
the smallest keys come first until the source's budget of words is full. A
budget larger than the source first takes whole epochs of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.storage import free_name, stored

WORD = r"[^\x20\x09-\x0D]+"
# Characters that are rare in prose and frequent in tables, markup and noise.
MARKS = r"[#$%&*|<>{}\[\]=~^\\]"


@dataclass(frozen=True)
class Mix:
    """Shares of a mix. Sources in order of their name, null last, take
    ``weights`` in turn, over and over."""

    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    total: float = 1.5        # words of the mix, as a multiple of all words
    max_epochs: float = 2.0   # how often a source may be repeated
    seed: int = 17
    documents_per_range: int = 50_000  # keys are sorted in ranges of about this size


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for plain prose, less the more marks a text has per word, at least 0.1."""
    marks = F.coalesce(F.regexp_count(text, F.lit(MARKS)), F.lit(0))
    return F.greatest(F.lit(0.1), 1 - marks / F.greatest(size, F.lit(1)))


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Words that each source should give.

    ``sizes`` has one row per source with ``source``, ``source_size`` and
    ``documents``; those columns and ``target`` are returned. Sources share
    the total by weight. Where that is over ``max_epochs`` times a source, the
    source gives just that, and the rest is shared again among the others.
    The result is found at once: ordered by size over weight, the sources
    that are full come first.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(mix.max_epochs)
    weighted = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, mix.weights)), (turn % len(mix.weights) + 1).cast("int"))).withColumn("cap", cap)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(mix.total) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    shared = weighted.withColumn("rate", left / F.sum("weight").over(after))
    full = F.col("cap") <= F.col("rate") * F.col("weight")
    rate = F.max(F.when(~full, F.col("rate"))).over(everything)
    return (shared.withColumn("common_rate", rate)
            .select("source", "source_size", "documents",
                    F.least("cap", F.coalesce(F.col("common_rate") * F.col("weight"), F.col("cap"))).alias("target")))


def draw(docs: DataFrame, mix: Mix = Mix(), weight: Column | None = None,
         columns: list[str] | None = None) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; its own columns, or those
    in ``columns``, are returned in the struct ``doc``, so that names can't
    clash. They are stored with the sizes, so every text is read only once.
    ``copies`` is how often the mix takes the document: once per whole epoch,
    and once more if its key is below the source's cut. The cut is the key at
    which the words drawn come closest to the target. Equal rows have equal
    keys and are taken together. A source without words has the target 0, and
    its documents are left out. Keys depend on the row's content and the seed
    alone, so a rerun gives the same mix.

    One source may hold most of the rows: its keys are spread over ranges,
    sums of ranges find the one with the cut, and only that one is sorted.
    """
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in columns or docs.columns)).alias("doc"), "source", "text",
        word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(mix.seed), "doc_id", "text").alias("draw"),
        *([] if weight is None else [weight.alias("weight")]))
    if weight is None:
        rows = rows.withColumn("weight", quality_weight(F.col("text"), F.col("size")))
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    rows = stored(rows.select("doc", "source", "size", (-F.log(uniform) / F.col("weight")).alias("key")), "mix-rows")
    keys = rows.select("source", "size", "key")

    targets = stored(source_targets(
        keys.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")), mix), "mix-targets")
    plan = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = (plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
            .withColumn("ranges", F.ceil(F.col("documents") / mix.documents_per_range)))

    # The distribution function of a plain exponential key keeps the order
    # and spreads the keys evenly enough.
    by_range = (_same_source(keys, plan)
                .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * F.col("ranges"))))
    sums = by_range.groupBy("source", "range", "rest").agg(F.sum("size").alias("words"))
    until = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    at_cut = (sums.withColumn("before", until - F.col("words"))
              .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
              .select(F.col("source").alias("cut_source"), F.col("range").alias("cut_range"), "before"))
    inside = by_range.join(at_cut, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("range") == F.col("cut_range")))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key", "size"))
    cuts = (inside.withColumn("reached", reached).groupBy("source", "cut_range")
            .agg(F.max(F.when(F.col("reached") - F.col("size") / 2 <= F.col("rest"), F.col("key"))).alias("cut")))
    plan = stored(
        plan.join(cuts.withColumnRenamed("source", "cut_source"), F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .select("source", "source_size", "target", "epochs", "ranges", "cut_range", "cut"), "mix-plan")

    key_range = F.floor((1 - F.exp(-F.col("key"))) * F.col("ranges"))
    partly = F.coalesce((key_range < F.col("cut_range")) | ((key_range == F.col("cut_range")) & (F.col("key") <= F.col("cut"))),
                        F.lit(False))
    # A full last range leaves no cut: then the whole source has been taken.
    return _same_source(rows, plan).select(
        "doc", "size", "source_size", "target", (F.col("epochs") + partly.cast("long")).alias("copies"))


def _same_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join on the source, where null is a source as well."""
    return rows.join(plan.withColumnRenamed("source", "plan_source"),
                     F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def mixed_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    drawn = draw(docs, mix).where("copies > 0")
    copy = free_name(docs, "copy")
    return drawn.select("doc.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(copy)).drop(copy)


def mix_report(documents: DataFrame) -> DataFrame:
    """Words that the mix takes of every document."""
    return draw(documents, columns=["doc_id"]).select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))
