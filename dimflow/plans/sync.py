"""The dimension sync as one declarative plan.

Per batch the sync admits events, applies the batch's rule changes in order,
routes the batch's data events with the rules as they then stand, and
applies upserts and row deletes in record order. ``batch`` is a column of
the input: a single batch for a one-shot run, the micro-batch id in a
stream, or a time bucket for a replay. Rules and table existence are looked
up as of the end of each event's batch, so many batches are applied in one
pass with no loop over batches:

* a rule covers data earlier in its own batch, never data of earlier batches;
* a drop of a sink table in batch ``d`` removes what earlier batches wrote;
* data written in the same batch as a drop is written after it.

Inputs besides the records: stored rule rows to replay as inserts in the
first batch (``seed_rules``), or, for a run that continues from stored
state, the rules in force (``initial_rules``), the tables that exist
(``existing_tables``) and their cells (``initial_cells``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.config import DELETE, SyncConfig
from dimflow.operators import envelope as E
from dimflow.operators import routing as R
from dimflow.operators.fold import CELL_COLUMNS, batch_deltas, fold_mutations, seq_of
from dimflow.operators.rules import STAGE_FEED, RuleLog, decode_rule_events, seed_rule_events
from dimflow.sources.tables import spread

POSITION = ["batch", "topic", "partition", "offset"]


class SyncPlan:
    """Lazily built DataFrames of one sync run over topic records.

    ``records`` are raw topic records (key, value, topic, partition, offset,
    timestamp) with an optional ``batch`` column.
    """

    def __init__(
        self,
        records: DataFrame,
        *,
        seed_rules: DataFrame | None = None,
        initial_rules: DataFrame | None = None,
        existing_tables: DataFrame | None = None,
        initial_cells: DataFrame | None = None,
        seed_batch: int = 0,
        share_parse: bool = False,
        explain_all: bool = False,
        config: SyncConfig,
    ):
        if "batch" not in records.columns:
            records = records.withColumn("batch", F.lit(0).cast("long"))
        self.records = records
        self.seed_rules = seed_rules
        self.initial_rules = initial_rules
        self.existing_tables = existing_tables
        self.initial_cells = initial_cells
        self.seed_batch = seed_batch
        self.share_parse = share_parse
        self.explain_all = explain_all
        self.config = config

    def _parse(self, records: DataFrame, texts: bool = True) -> DataFrame:
        return E.parse_records(spread(records), audit_fields=False, texts=texts)

    # -- events --------------------------------------------------------------

    @cached_property
    def parsed(self) -> DataFrame:
        """Every record, parsed, its row image as texts. With ``share_parse`` it is kept for the
        life of the plan (see :meth:`release`) and every branch reads it."""
        parsed = self._parse(self.records)
        if self.share_parse:
            parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        return parsed

    def release(self) -> None:
        """Drop what the plan keeps cached."""
        if self.share_parse and "parsed" in self.__dict__:
            self.parsed.unpersist()

    def _candidates(self, names: Callable[[], list[str]]) -> DataFrame:
        """Parsed records whose text can name one of ``names``: the shared
        parse, which needs no names, or a parse of the prefiltered records."""
        if self.share_parse:
            return self.parsed
        return self._parse(self.records.where(E.may_name_table(names())))

    @cached_property
    def admitted(self) -> DataFrame:
        """Every admitted event."""
        return E.admit(self.parsed, self.config)

    @cached_property
    def rule_changes(self) -> DataFrame:
        """Rule events of the feed (one per record position), after any
        replayed stored rule rows. Only records whose text can name the rule
        table are parsed."""
        candidates = self._candidates(lambda: [self.config.rule_table])
        feed = decode_rule_events(E.admit(candidates, self.config), self.config, batch=F.col("batch")).dropDuplicates(
            ["batch", "topic", "partition", "offset"]
        )
        if self.seed_rules is None:
            return feed
        return seed_rule_events(self.seed_rules, batch=self.seed_batch).unionByName(feed)

    @cached_property
    def rule_log(self) -> RuleLog:
        return RuleLog(self.rule_changes, existing=self.existing_tables, rules=self.initial_rules)

    @cached_property
    def source_tables(self) -> list[str]:
        """Source tables that have a rule in some batch (a handful of names)."""
        rows = self.rule_log.rules_by_batch().where(F.col("is_rule")).select("source_table").distinct().collect()
        return [r.source_table for r in rows]

    @cached_property
    def data_events(self) -> DataFrame:
        """Admitted data events of tables that have a rule in some batch."""
        candidates = self._parse(self.records.where(E.may_name_table(self.source_tables)), texts=False)
        return R.data_events(E.admit(candidates, self.config), self.config)

    def _route(self, events: DataFrame, how: str = "inner") -> DataFrame:
        routed = R.route(events, self.rule_log.rules_by_batch(), how)
        return R.check_writes(R.with_mutation(routed).withColumn("seq", seq_of()), self.rule_log.tables_by_batch())

    @cached_property
    def routed(self) -> DataFrame:
        """Routed data events with row key, action, and write decision."""
        return self._route(self.data_events)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Every record with the cells it writes, or with the ``reason`` why it writes none.

        Rule changes have the reason ``bad_rule``, whether or not they are applied.
        """
        table = F.col("table_name")
        why_not = F.coalesce(
            E.admission_reason(self.config),
            F.when(table.isNull(), F.lit("no_table")).when(table == self.config.rule_table, F.lit("bad_rule")),
        )
        events = self.parsed.select(*POSITION, "type", "data", "table_name", why_not.alias("why_not")).withColumn(
            "table_name", F.when(F.col("why_not").isNull(), table))
        checked = self._route(events, how="left")
        no_rule = F.when(F.col("sink_table").isNull(), F.lit("no_rule"))
        reason = F.coalesce(F.col("why_not"), no_rule, F.col("reason"))
        return R.with_items(checked.withColumn("reason", reason), project=self.config.project_columns)

    @cached_property
    def mutations(self) -> DataFrame:
        """Routed events with the cells they write instead of their row images.

        With ``explain_all`` they are taken from :attr:`outcomes`, so that a run which
        also needs the rejects parses each record once. Otherwise only records that
        can name a table with a rule are parsed.
        """
        if self.explain_all:
            return self.outcomes.where(F.col("sink_table").isNotNull())
        events = E.admit(self._candidates(lambda: self.source_tables), self.config)
        return R.with_items(self._route(R.data_events(events, self.config)), project=self.config.project_columns)

    @cached_property
    def surviving(self) -> DataFrame:
        """Mutations that shape the final cells."""
        return self.mutations.where(F.col("written") & F.col("survives"))

    @cached_property
    def written(self) -> DataFrame:
        return self.routed.where(F.col("written"))

    def cell_writes(self, project: bool | None = None, surviving_only: bool = True) -> DataFrame:
        """One row per non-null cell written by an upsert."""
        project = self.config.project_columns if project is None else project
        src = self.written.where(F.col("survives")) if surviving_only else self.written
        upserts = src.where(F.col("action") != DELETE)
        return R.explode_cells(upserts, project=project)

    # -- results -------------------------------------------------------------

    def cells(self) -> DataFrame:
        """Every cell of every sink table that exists at the end.

        Cell writes and row deletes come out of one pass over the routed
        events and are folded together.
        """
        mutations = R.mutation_rows(self.surviving).drop("batch")
        if self.initial_cells is not None:
            final = self.rule_log.tables_by_batch().where(F.col("to_batch").isNull())
            kept = final.where(F.col("exists") & F.col("last_drop_batch").isNull()).select("sink_table")
            start = self.initial_cells.join(kept, "sink_table", "left_semi").select(
                *CELL_COLUMNS, F.struct(F.lit(-1).cast("long").alias("b"), F.lit(-1).alias("p"),
                                        F.lit(-1).cast("long").alias("o")).alias("seq")
            )
            mutations = mutations.unionByName(start)
        return fold_mutations(mutations)

    def deltas(self) -> DataFrame:
        """What every batch wrote to the sink tables that exist at the end, since they were created."""
        return batch_deltas(R.mutation_rows(self.surviving))

    def deleted_rows(self) -> DataFrame:
        """Rows with a surviving written delete: sink_table, row_key."""
        return self.surviving.where(F.col("action") == DELETE).select("sink_table", "row_key")

    def tables(self) -> DataFrame:
        """Sink tables that exist at the end (column sink_table)."""
        return self.rule_log.tables_at_end()

    def rejects(self) -> DataFrame:
        """Every record position the sync neither applies as a rule change
        nor writes, with the first reason: topic, partition, offset, batch, reason."""
        failed = self.outcomes.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "batch", "reason")
        applied = self.rule_log.checked.where((F.col("stage") == STAGE_FEED) & F.col("accepted")).select(*POSITION)
        return E.distinct_records(failed.join(applied, POSITION, "left_anti"))
