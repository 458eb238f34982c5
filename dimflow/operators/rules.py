"""Routing rules: decode, validate, apply in order, and keep per source table.

A routing rule says which sink table a source table's rows go to, which
columns are kept, which column family is written and which column is the
row key. Rules arrive as change events of the rule table in the
configuration database, and an initial set may come from the stored rule
table.

Rule changes are a control stream: a handful of events per configuration
edit, not per business row. Their effect on sink tables is sequential (a
create fails over a table whose name differs only by letter case from one
that exists at that moment), so that part runs as an ordered scan per
case-folded sink name in ``applyInPandas``; groups are independent, so sinks
are spread over tasks. Everything else is plain DataFrame code.
"""

from __future__ import annotations

from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.config import (
    BOOTSTRAP_INSERT,
    DELETE,
    RULE_FIELDS,
    RULE_FIELDS_CAMEL,
    RULE_TYPES,
    UPDATE,
    SyncConfig,
)
from dimflow.functions import json_values as J
from dimflow.functions.names import clean_list, is_plain_identifier, join_list
from dimflow.lineage import materialize

# Stage of a rule change: a stored rule row replayed as an insert, or a
# change event from the feed.
STAGE_SEED = 0
STAGE_FEED = 1
# Order key of a rule change: batch, stage, topic partition, offset (for seed
# rows, the rank of the row by source table), and the topic.
ORDER = ["batch", "stage", "partition", "offset", "topic"]

RULE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("stage", T.IntegerType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("sink_table", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("families", T.ArrayType(T.StringType())),
        T.StructField("sink_row_key", T.StringType()),
    ]
)


def _bind(data: Column, snake: str, camel: str) -> Column:
    """A rule field from the row image by its snake_case name, else camelCase."""
    return F.coalesce(
        J.cell_text(F.try_element_at(data, F.lit(snake))),
        J.cell_text(F.try_element_at(data, F.lit(camel))),
    )


def decode_rule_events(admitted: DataFrame, config: SyncConfig, batch: Column | None = None) -> DataFrame:
    """Admitted change events of the rule table, bound to rule fields.

    Only events whose table is exactly the rule table are rules, from either
    admitted database; business rows never are, even with a source_table
    column. Lists are split on commas, items trimmed and empty items dropped.
    """
    rules = admitted.where(F.col("table_name") == config.rule_table)
    data = F.col("data")
    fields = {snake: _bind(data, snake, camel) for snake, camel in zip(RULE_FIELDS, RULE_FIELDS_CAMEL)}
    return rules.select(
        (batch if batch is not None else F.lit(0)).cast("long").alias("batch"),
        F.lit(STAGE_FEED).alias("stage"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("topic").cast("string").alias("topic"),
        F.col("type"),
        fields["source_table"].alias("source_table"),
        fields["sink_table"].alias("sink_table"),
        clean_list(fields["sink_columns"]).alias("columns"),
        clean_list(fields["sink_family"]).alias("families"),
        fields["sink_row_key"].alias("sink_row_key"),
    )


def seed_rule_events(rule_rows: DataFrame, batch: int = 0) -> DataFrame:
    """Stored rule rows as rule changes: each an insert, in source-table order.

    ``rule_rows`` has the rule table's columns (source_table, sink_table,
    sink_columns, sink_family, sink_row_key) as text.
    """
    # The stored rule table holds one row per source table, so ranking it in
    # one ordered window is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("source_table").asc_nulls_first()))
    return rule_rows.select(
        F.lit(batch).cast("long").alias("batch"),
        F.lit(STAGE_SEED).alias("stage"),
        F.lit(None).cast("int").alias("partition"),
        rank.cast("long").alias("offset"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(BOOTSTRAP_INSERT).alias("type"),
        F.col("source_table").cast("string"),
        F.col("sink_table").cast("string"),
        clean_list(F.col("sink_columns").cast("string")).alias("columns"),
        clean_list(F.col("sink_family").cast("string")).alias("families"),
        F.col("sink_row_key").cast("string"),
    )


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def early_reason() -> Column:
    """Checks that need only the event itself, in order of precedence."""
    return (
        F.when(~F.coalesce(F.col("type").isin(*RULE_TYPES), F.lit(False)), F.lit("unknown_type"))
        .when(_blank(F.col("source_table")), F.lit("no_source"))
        .when(_blank(F.col("sink_table")), F.lit("no_sink"))
        .when(~is_plain_identifier(F.col("sink_table")), F.lit("bad_sink_name"))
    )


def late_reason() -> Column:
    """Checks after the case clash, which delete events skip."""
    return (
        F.when(F.coalesce(F.size("columns"), F.lit(0)) == 0, F.lit("no_columns"))
        .when(F.coalesce(F.size("families"), F.lit(0)) == 0, F.lit("no_family"))
        .when(_blank(F.col("sink_row_key")), F.lit("no_row_key"))
    )


_CHECKED_SCHEMA = T.StructType(
    RULE_EVENT_SCHEMA.fields
    + [
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("drop_effect", T.StringType()),
        T.StructField("create_effect", T.StringType()),
    ]
)


def _sink_group_scanner():
    """The ordered scan over one case-folded sink name, for ``applyInPandas``.

    Built inside a function so it is shipped to executors by value; they do
    not need this package installed.
    """
    columns = [f.name for f in _CHECKED_SCHEMA.fields]
    delete, update = DELETE, UPDATE

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        """Apply the rule changes of one case-folded sink name in order.

        At most one spelling of a folded name exists at a time, because a
        change naming another spelling while one exists is rejected; so the
        state is that one spelling or nothing. ``stage`` -1 rows are tables
        that exist before the first change.
        """
        rows = rows.sort_values(["batch", "stage", "partition", "offset", "topic"], na_position="first")
        current = None
        out = []
        for row in rows.itertuples(index=False):
            name = row.sink_table
            if row.stage < 0:
                current = name
                continue
            kind = row.type
            change = (row.batch, row.stage, row.partition, row.offset, row.topic, kind, row.source_table, name,
                      row.columns, row.families, row.sink_row_key)
            if current is not None and current != name:
                out.append((*change, False, "sink_case_clash", None, None))
                continue
            if kind != delete and row.late_reason is not None:
                out.append((*change, False, row.late_reason, None, None))
                continue
            drop_effect = create_effect = None
            if kind in (delete, update):
                drop_effect = "dropped" if current == name else "missing"
                current = None
            if kind != delete:
                create_effect = "exists" if current == name else "created"
                current = name
            out.append((*change, True, None, drop_effect, create_effect))
        result = pd.DataFrame(out, columns=columns)
        return result.astype({"batch": "int64", "stage": "int32", "partition": "Int32", "offset": "int64"})

    return scan


class RuleLog:
    """The outcome of applying an ordered set of rule changes.

    ``changes`` are rule events (:data:`RULE_EVENT_SCHEMA`), from stored rule
    rows and from the feed. ``existing`` lists sink tables that exist before
    the first change (column ``sink_table``), and ``rules`` the rules in
    force before it (rule table columns, lists cleaned), for a run that
    continues from an earlier state.
    """

    def __init__(self, changes: DataFrame, existing: DataFrame | None = None, rules: DataFrame | None = None):
        # Rule changes come from a scan of the whole feed; keep them so that
        # nothing downstream scans it again.
        self.changes = materialize(changes)
        self.existing = existing
        self.initial_rules = rules
        self.spark = self.changes.sparkSession

    @cached_property
    def has_changes(self) -> bool:
        """False for most batches of a stream; the state before them then holds."""
        return not self.changes.isEmpty()

    @cached_property
    def checked(self) -> DataFrame:
        """Every change with ``accepted``, ``reason`` and its table effects."""
        return materialize(self._check()) if self.has_changes else self.spark.createDataFrame([], _CHECKED_SCHEMA)

    def _check(self) -> DataFrame:
        changes = self.changes.withColumn("early_reason", early_reason()).withColumn("late_reason", late_reason())
        early = changes.where(F.col("early_reason").isNotNull()).select(
            *[F.col(c) for c in self.changes.columns],
            F.lit(False).alias("accepted"),
            F.col("early_reason").alias("reason"),
            F.lit(None).cast("string").alias("drop_effect"),
            F.lit(None).cast("string").alias("create_effect"),
        )
        candidates = changes.where(F.col("early_reason").isNull()).drop("early_reason")
        if self.existing is not None:
            state = self.existing.select(
                F.lit(-1).cast("long").alias("batch"),
                F.lit(-1).alias("stage"),
                F.lit(None).cast("int").alias("partition"),
                F.lit(-1).cast("long").alias("offset"),
                F.lit(None).cast("string").alias("topic"),
                F.lit(None).cast("string").alias("type"),
                F.lit(None).cast("string").alias("source_table"),
                F.col("sink_table"),
                F.lit(None).cast("array<string>").alias("columns"),
                F.lit(None).cast("array<string>").alias("families"),
                F.lit(None).cast("string").alias("sink_row_key"),
                F.lit(None).cast("string").alias("late_reason"),
            )
            candidates = candidates.unionByName(state)
        scanned = candidates.groupBy(F.lower(F.col("sink_table")).alias("_folded")).applyInPandas(
            _sink_group_scanner(), schema=_CHECKED_SCHEMA
        )
        return scanned.unionByName(early)

    # -- outputs -----------------------------------------------------------

    def rejected(self) -> DataFrame:
        """Feed rule changes that cannot be applied, with the first reason."""
        return self.checked.where(~F.col("accepted"))

    def accepted(self) -> DataFrame:
        return self.checked.where(F.col("accepted"))

    def actions(self) -> DataFrame:
        """Create and drop actions in order, with their effect.

        An update drops and then recreates the sink named in its new image.
        """
        acc = self.accepted()
        drops = acc.where(F.col("drop_effect").isNotNull()).select(
            *ORDER, F.lit(0).alias("step"), F.lit("drop").alias("action"), "sink_table",
            F.lit(None).cast("string").alias("families"), F.col("drop_effect").alias("effect"),
        )
        creates = acc.where(F.col("create_effect").isNotNull()).select(
            *ORDER, F.lit(1).alias("step"), F.lit("create").alias("action"), "sink_table",
            join_list(F.col("families")).alias("families"), F.col("create_effect").alias("effect"),
        )
        actions = drops.unionByName(creates)
        # Actions are few (one or two per configuration change), so numbering
        # them in one ordered window is cheap.
        order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in ORDER], F.col("step"))
        return actions.withColumn("action_seq", F.row_number().over(order).cast("int"))

    def versions(self) -> DataFrame:
        """Every accepted change per source table with what follows it.

        Columns: the change, ``version`` (numbering of non-delete changes per
        source table) and ``next_*`` (the next accepted change of the same
        source table, if any).
        """
        acc = self.accepted().select(*ORDER, "type", "source_table", "sink_table", "columns", "families", "sink_row_key")
        if self.initial_rules is not None:
            acc = acc.unionByName(
                self.initial_rules.select(
                    F.lit(-1).cast("long").alias("batch"), F.lit(-1).alias("stage"),
                    F.lit(None).cast("int").alias("partition"), F.lit(-1).cast("long").alias("offset"),
                    F.lit(None).cast("string").alias("topic"), F.lit(BOOTSTRAP_INSERT).alias("type"), "source_table", "sink_table",
                    "columns", "families", "sink_row_key",
                )
            )
        w = Window.partitionBy("source_table").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
        return acc.select(
            "*",
            F.lead("type").over(w).alias("next_type"),
            F.lead("batch").over(w).alias("next_batch"),
            F.lead("stage").over(w).alias("next_stage"),
            F.lead("partition").over(w).alias("next_partition"),
            F.lead("offset").over(w).alias("next_offset"),
        )

    def latest(self) -> DataFrame:
        """The rule per source table after every change: the last accepted
        change, unless it is a delete."""
        if self.initial_rules is not None and not self.has_changes:
            return self.initial_rules
        v = self.versions()
        last = v.where(F.col("next_type").isNull() & (F.col("type") != DELETE))
        return last.select("source_table", "sink_table", "columns", "families", "sink_row_key")

    def rules_by_batch(self) -> DataFrame:
        """The rule in force at the end of each batch, per source table.

        Columns: source_table, from_batch, to_batch (exclusive, null when
        open), is_rule (false after a delete) and the rule fields. A rule
        covers data of its own batch, whichever position it arrived at.
        """
        if self.initial_rules is not None and not self.has_changes:
            return self.initial_rules.select(
                "source_table", F.lit(-1).cast("long").alias("from_batch"), F.lit(None).cast("long").alias("to_batch"),
                F.lit(True).alias("is_rule"), "sink_table", "columns", "families", "sink_row_key")
        v = self.versions()
        last_in_batch = v.where(F.col("next_batch").isNull() | (F.col("next_batch") != F.col("batch")))
        w = Window.partitionBy("source_table").orderBy("batch")
        return last_in_batch.select(
            "source_table",
            F.col("batch").alias("from_batch"),
            F.lead("batch").over(w).alias("to_batch"),
            (F.col("type") != DELETE).alias("is_rule"),
            "sink_table", "columns", "families", "sink_row_key",
        )

    def tables_by_batch(self) -> DataFrame:
        """Whether each sink table exists at the end of each batch with
        actions, plus its last drop: columns sink_table, from_batch,
        to_batch, exists, last_drop_batch."""
        if self.existing is not None and not self.has_changes:
            return self.existing.select(
                "sink_table", F.lit(-1).cast("long").alias("from_batch"), F.lit(None).cast("long").alias("to_batch"),
                F.lit(True).alias("exists"), F.lit(None).cast("long").alias("last_drop_batch"))
        a = self.actions().select(*ORDER, "step", "action", "sink_table")
        if self.existing is not None:
            a = a.unionByName(
                self.existing.select(
                    F.lit(-1).cast("long").alias("batch"), F.lit(-1).alias("stage"),
                    F.lit(None).cast("int").alias("partition"), F.lit(-1).cast("long").alias("offset"),
                    F.lit(None).cast("string").alias("topic"), F.lit(0).alias("step"),
                    F.lit("create").alias("action"), "sink_table",
                )
            )
        order = F.struct("stage", "partition", "offset", "topic", "step")
        per_batch = a.groupBy("sink_table", "batch").agg(
            F.max_by("action", order).alias("last_action"),
            F.bool_or(F.col("action") == "drop").alias("dropped"),
        )
        sink = Window.partitionBy("sink_table")
        return per_batch.select(
            "sink_table",
            F.col("batch").alias("from_batch"),
            F.lead("batch").over(sink.orderBy("batch")).alias("to_batch"),
            (F.col("last_action") == "create").alias("exists"),
            F.max(F.when(F.col("dropped"), F.col("batch"))).over(sink).alias("last_drop_batch"),
        )

    def tables_at_end(self) -> DataFrame:
        """Sink tables that exist after every change, with their families."""
        t = self.tables_by_batch().where(F.col("to_batch").isNull() & F.col("exists")).select("sink_table")
        return t


def rules_as_text(rules: DataFrame) -> DataFrame:
    """Rules with lists joined by ',' in the rule table's column names."""
    return rules.select(
        "source_table", "sink_table",
        join_list(F.col("columns")).alias("sink_columns"),
        join_list(F.col("families")).alias("sink_family"),
        "sink_row_key",
    )
