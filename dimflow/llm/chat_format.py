"""Format conversations as training examples, one per assistant turn.

Every reply becomes an example of its own: all turns before it are context,
and only the reply itself is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """``text`` without anything that reads as a control string."""
    for plain, safe in (("&", "&amp;"), ("<|", "&lt;|")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in (("\n", "&#10;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def chat_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, one row per
    turn. Returns ``conv_id``, ``target`` (place of the last turn in the
    example, from 0), ``text``, ``loss_start`` and ``loss_chars`` (the trained
    characters, counted in code points) and ``complete``, true where the
    example ends with the last turn of its conversation. A conversation that
    doesn't end with a reply gets one more example, without trained
    characters, so that no turn is lost.

    Null roles and texts are empty. Rows with the same turn number all count
    and are ordered by role and text; rows with a null ``conv_id`` form one
    conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    header = lambda t: F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit("&#10;")), F.lit("\n"))
    parts = conversations.select(
        "conv_id",
        F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"),
        F.transform("turns", header).alias("headers"),
        F.transform("turns", lambda t: escape(t["text"])).alias("texts"))
    last = F.size("texts") - 1
    targets = F.filter(F.sequence(F.lit(0), last), lambda i: F.get("replies", i) | (i == last))
    examples = parts.select("*", (last).alias("last"), F.explode(targets).alias("target"))
    before = F.array_join(F.transform(
        F.slice(F.arrays_zip("headers", "texts"), F.lit(1), F.col("target")),
        lambda t: F.concat(t["headers"], t["texts"], F.lit(f"{END}\n"))), "")
    context = F.concat(before, F.get("headers", F.col("target")))
    reply = F.get("texts", F.col("target"))
    return examples.select(
        "conv_id", "target", context.alias("context"), reply.alias("reply"),
        F.get("replies", F.col("target")).alias("trained"), (F.col("target") == F.col("last")).alias("complete"),
    ).select(
        "conv_id", "target", F.concat("context", "reply", F.lit(f"{END}\n")).alias("text"),
        F.length("context").alias("loss_start"),
        F.when(F.col("trained"), F.length("reply")).otherwise(0).alias("loss_chars"), "complete")


def trained_text(example: DataFrame) -> Column:
    """What an example trains on, as it was before formatting."""
    return unescape(F.substring(example["text"], example["loss_start"] + 1, example["loss_chars"]))


def turns_of(text: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END) - 1)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    # Texts never hold the marker, so splitting at it finds just the turns.
    parts = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def chat_report(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of all turns and of all trained text, both
    read back from the formatted examples."""
    examples = chat_examples(turns)
    read = F.when(F.col("complete"), turns_of(F.col("text")))
    rows = examples.select(
        "conv_id", "target", F.length("text").alias("chars"), F.size(read).alias("n_turns"),
        F.sha2(F.array_join(F.transform(read, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"), trained_text(examples).alias("trained"))
    trained = F.array_join(F.transform(F.sort_array("replies"), lambda r: r["trained"]), "")
    return rows.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        F.collect_list(F.struct("target", "trained")).alias("replies"), F.sum("chars").alias("formatted_chars"),
    ).select("conv_id", "n_turns", "turns_sha256", F.length(trained).cast("long").alias("loss_chars"),
             F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")
