"""Route admitted data events to sink tables and turn them into mutations.

Routing is an equi-join of events to rules on the table name. The rule side
holds one row per rule version, so adaptive execution broadcasts it once its
runtime size is known, and falls back to a shuffle join if it is ever large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.config import DELETE, SyncConfig
from dimflow.functions import json_values as J

UPSERT = "upsert"
REJECT_NO_ROW_KEY = "no_row_key"
REJECT_MISSING_SINK = "missing_sink"


def data_events(admitted: DataFrame, config: SyncConfig) -> DataFrame:
    """Admitted events that are not rule changes and name a table."""
    return admitted.where(F.col("table_name").isNotNull() & (F.col("table_name") != config.rule_table))


def route(events: DataFrame, rules_by_batch: DataFrame, how: str = "inner") -> DataFrame:
    """Join each data event to the rule in force at the end of its batch.

    ``events`` needs ``batch`` and ``table_name``. Matching is exact and
    case-sensitive; the database is not compared. Events without a rule are
    dropped, or with ``how="left"`` kept with nulls. Adds source_table, sink_table, columns, families, family (the
    first family) and sink_row_key.
    """
    rules = rules_by_batch.where(F.col("is_rule")).select(
        F.col("source_table"), F.col("from_batch"), F.col("to_batch"),
        F.col("sink_table"), F.col("columns"), F.col("families"), F.col("sink_row_key"),
    )
    cond = (
        (events["table_name"] == rules["source_table"])
        & (events["batch"] >= rules["from_batch"])
        & (rules["to_batch"].isNull() | (events["batch"] < rules["to_batch"]))
    )
    routed = events.join(rules, cond, how).drop("from_batch", "to_batch")
    return routed.withColumn("family", F.element_at(F.col("families"), 1))


def row_key(data: Column, key_column: Column) -> Column:
    """The row key: cell text of the named column, read before projection.

    Absent, JSON null and empty keys give null; 123 and "123" give "123".
    """
    text = J.cell_text(F.try_element_at(data, key_column))
    return F.when(text != "", text)


def classify(op_type: Column) -> Column:
    """``delete`` deletes the row; every other type, even null or unknown, upserts."""
    return F.when(op_type.eqNullSafe(DELETE), F.lit(DELETE)).otherwise(F.lit(UPSERT))


def with_mutation(routed: DataFrame) -> DataFrame:
    """Add ``row_key`` and ``action`` to routed events."""
    return routed.withColumn("row_key", row_key(F.col("data"), F.col("sink_row_key"))).withColumn(
        "action", classify(F.col("type"))
    )



def non_null_cells(data: Column, columns: Column | None) -> Column:
    """Listed (or, without a list, all) columns whose value is not JSON null."""
    if columns is None:
        return F.map_filter(data, lambda k, v: ~J.is_json_null(v))
    return F.map_filter(data, lambda k, v: F.array_contains(columns, k) & ~J.is_json_null(v))


def check_writes(mutations: DataFrame, tables_by_batch: DataFrame) -> DataFrame:
    """Decide which routed events are written.

    Adds ``sink_exists`` (the sink exists after its batch's rule actions),
    ``reason`` (``no_row_key`` or ``missing_sink``; null when written),
    ``written`` and ``survives`` (written, and no later batch dropped the
    sink, and it exists at the end; only surviving writes shape the final
    cells).
    """
    t = tables_by_batch.select(
        F.col("sink_table").alias("_t_sink"), "from_batch", "to_batch", "exists", "last_drop_batch",
    )
    cond = (
        (mutations["sink_table"] == t["_t_sink"])
        & (mutations["batch"] >= t["from_batch"])
        & (t["to_batch"].isNull() | (mutations["batch"] < t["to_batch"]))
    )
    joined = mutations.join(t, cond, "left")
    final = tables_by_batch.where(F.col("to_batch").isNull()).select(
        F.col("sink_table").alias("_f_sink"), F.col("exists").alias("_exists_at_end"),
        F.col("last_drop_batch").alias("_last_drop"),
    )
    joined = joined.join(final, joined["sink_table"] == final["_f_sink"], "left")
    exists = F.coalesce(F.col("exists"), F.lit(False))
    reason = F.when(F.col("row_key").isNull(), F.lit(REJECT_NO_ROW_KEY)).when(~exists, F.lit(REJECT_MISSING_SINK))
    survives = (
        reason.isNull()
        & F.coalesce(F.col("_exists_at_end"), F.lit(False))
        & (F.col("_last_drop").isNull() | (F.col("batch") >= F.col("_last_drop")))
    )
    return joined.select(
        *[F.col(c) for c in mutations.columns],
        exists.alias("sink_exists"),
        reason.alias("reason"),
        reason.isNull().alias("written"),
        survives.alias("survives"),
    )


def explode_cells(upserts: DataFrame, project: bool = True) -> DataFrame:
    """One row per non-null cell of each upsert.

    Keeps the listed columns when ``project`` is true, else every column of
    the row image. Adds ``qualifier`` and ``value`` (cell text).
    """
    cells = non_null_cells(F.col("data"), F.col("columns") if project else None)
    return upserts.select("*", F.explode(cells).alias("qualifier", "_v")).withColumn(
        "value", J.cell_text(F.col("_v"))
    ).drop("_v")


def with_items(routed: DataFrame, project: bool = True) -> DataFrame:
    """Routed events with the cells each writes (``items``) in place of its row image.

    ``data`` holds texts. A delete has one item without qualifier and value, and no family.
    """
    def is_cell(entry: Column) -> Column:
        written = entry["value"].isNotNull()
        return written & F.array_contains(F.col("columns"), entry["key"]) if project else written

    as_items = F.transform(
        F.filter(F.map_entries(F.col("data")), is_cell),
        lambda e: F.struct(e["key"].alias("qualifier"), J.unmarked(e["value"]).alias("value")),
    )
    marker = F.array(F.struct(F.lit(None).cast("string").alias("qualifier"), F.lit(None).cast("string").alias("value")))
    is_delete = F.col("action") == DELETE
    items = F.when(is_delete, marker).otherwise(as_items)
    family = F.when(is_delete, F.lit(None).cast("string")).otherwise(F.col("family"))
    return routed.select("batch", "topic", "partition", "offset", "sink_table", "row_key", family.alias("family"), "action",
                         "seq", "reason", "written", "survives", items.alias("items"))


def received_by_table(mutations: DataFrame) -> DataFrame:
    """What each sink table received from routed events with ``items``: upserts, deletes, cells, rejected events."""
    position = ["batch", "topic", "partition", "offset"]
    events = mutations.select(*position, "sink_table", "action", "written", F.size("items").alias("n")).dropDuplicates(position)
    is_delete = F.col("action") == DELETE
    upserted = F.col("written") & ~is_delete
    return events.groupBy("sink_table").agg(
        F.count(F.when(upserted, 1)).alias("upserts"),
        F.count(F.when(F.col("written") & is_delete, 1)).alias("deletes"),
        F.coalesce(F.sum(F.when(upserted, F.col("n"))), F.lit(0)).alias("cells"),
        F.count(F.when(~F.col("written"), 1)).alias("rejected"),
    )


def mutation_rows(written: DataFrame) -> DataFrame:
    """Cell writes and row-delete markers of written events with ``items``, in one pass.

    An upsert gives one row per non-null cell; a delete gives one marker row
    with null family, qualifier and value. Columns: batch, sink_table,
    row_key, family, qualifier, value, seq.
    """
    # Before a plain inline, Spark looks for empty items, for which it would compute all items twice.
    rows = written.select("batch", "sink_table", "row_key", "family", "seq", "action", F.inline_outer("items"))
    return rows.where(F.col("qualifier").isNotNull() | (F.col("action") == DELETE)).select(
        "batch", "sink_table", "row_key", "family", "qualifier", "value", "seq"
    )
