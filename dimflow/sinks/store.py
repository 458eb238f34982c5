"""Dimension tables in the Spark catalog, kept as per-batch deltas.

Each sink table is a Parquet table in one catalog database, with
the column families it was created with kept as a table property. A table
holds, per batch, the cells that batch wrote and a tombstone for every row
the batch deleted:

    row_key, family, qualifier, value, deleted, batch (partition column)

A batch overwrites only its own partition, so write cost follows the batch
size and re-running a failed batch replaces what its first attempt wrote.
Reading folds the partitions: a row's cells are those written in or after
its last tombstone's batch, and each cell takes its value from the latest
batch. Dropping a table empties it first, so a later create starts empty.

A second database holds the job's own state after the last two batches (the
rules in force and the sink tables that exist) and quarantined records.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.lineage import materialize
from dimflow.operators.fold import CELL_COLUMNS, ROW_KEY
from dimflow.sinks.batches import path_exists

CELL_SCHEMA = "row_key string, family string, qualifier string, value string, deleted boolean, batch bigint"
STATE_SCHEMA = (
    "kind string, source_table string, sink_table string, columns array<string>, families array<string>, "
    "sink_row_key string, batch bigint, slot int"
)
STATE_COLUMNS = ["kind", "source_table", "sink_table", "columns", "families", "sink_row_key"]
DELTA_COLUMNS = ["row_key", "family", "qualifier", "value", "deleted"]
COMPACTED_SCHEMA = f"{CELL_SCHEMA}, sink_table string"
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, reason string, batch bigint"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def _overwriting(spark: SparkSession, mode: str):
    """Replace all partitions of a table (static) or only those written to (dynamic)."""
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, mode)
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


def _by_batch(rows: DataFrame) -> DataFrame:
    """``rows`` arranged so that small batches become one file each, and a large one is written by several tasks."""
    return rows.hint("rebalance", "batch")


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class StoreState:
    """Rules in force and sink tables that exist after a committed batch."""

    batch: int
    slot: int  # its partition of the state table
    rules: DataFrame
    tables: DataFrame
    rows: DataFrame  # both, as the state table holds them


def _state_of(batch: int, slot: int, rows: DataFrame) -> StoreState:
    return StoreState(
        batch,
        slot,
        rows.where(F.col("kind") == "rule").select("source_table", "sink_table", "columns", "families", "sink_row_key"),
        rows.where(F.col("kind") == "table").select("sink_table"),
        rows,
    )


class DimensionStore:
    """Sink tables of one deployment, under ``root`` in database ``namespace``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # Named after the folder, so that a new process finds the same tables.
        self.namespace = namespace or f"dim_{hashlib.sha256(self.root.encode()).hexdigest()[:10]}"
        self.control = f"{self.namespace}_state"
        # The state this object committed last, so a running job does not
        # read it back from the table before every batch.
        self._last_state: StoreState | None = None
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(self.namespace)} LOCATION '{self.root}/{self.namespace}'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(self.control)} LOCATION '{self.root}/{self.control}'")
        # The job's own tables live at fixed folders, so a new session finds
        # the committed state again and picks up its batch partitions.
        for name, schema, part in (("state", STATE_SCHEMA, "slot"), ("quarantine", QUARANTINE_SCHEMA, "batch"),
                                   ("compacted", COMPACTED_SCHEMA, "sink_table")):
            location = f"{self.root}/{self.control}_tables/{name}"
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {_q(self.control)}.{name} ({schema}) USING parquet "
                f"PARTITIONED BY ({part}) LOCATION '{location}'"
            )
            if path_exists(spark, location):
                spark.sql(f"ALTER TABLE {_q(self.control)}.{name} RECOVER PARTITIONS")
        self._register_committed()

    def _register_committed(self) -> None:
        """Make sink tables of the committed state known to a catalog that
        doesn't have them, as in a new process."""
        state = self.load_state()
        if state is None:
            return
        families = {r.sink_table: r.families for r in state.rules.select("sink_table", "families").collect()}
        for row in state.tables.collect():
            new = self.create(row.sink_table, families.get(row.sink_table) or [])
            if new and path_exists(self.spark, self._folder(row.sink_table)):
                self.spark.sql(f"ALTER TABLE {self.qualified(row.sink_table)} RECOVER PARTITIONS")
        for row in self.spark.table(f"{_q(self.control)}.compacted").select("sink_table").distinct().collect():
            if self.exists(row.sink_table):
                self._replace_with_compacted(row.sink_table)

    # -- catalog -------------------------------------------------------------

    def qualified(self, name: str) -> str:
        return f"{_q(self.namespace)}.{_q(name)}"

    def _folder(self, name: str) -> str:
        return f"{self.root}/{self.namespace}/{name.lower()}"

    def _overwrite_partition(self, table: str, partition: str, rows: DataFrame, columns: list[str]) -> None:
        """Replace one partition of ``table``, such as ``batch = 3``, with ``rows``; others stay."""
        # A micro-batch has a session of its own, which alone knows its frames.
        rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition}) SELECT * FROM {{rows}}",
                              rows=rows.select(*columns))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.namespace) if not t.isTemporary)

    def families(self, name: str) -> list[str]:
        props = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}
        return [f for f in props.get("families", "").split(",") if f]

    def create(self, name: str, families: list[str]) -> bool:
        """Create an empty table with its families; False if it exists (kept as is)."""
        if self.exists(name):
            return False
        fams = ",".join(families).replace("'", "")
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({CELL_SCHEMA}) USING parquet PARTITIONED BY (batch) "
            f"LOCATION '{self._folder(name)}' TBLPROPERTIES ('families' = '{fams}')"
        )
        return True

    def drop(self, name: str) -> bool:
        """Drop a table and its data; False (a no-op) if it does not exist."""
        if not self.exists(name):
            return False
        # The table has a folder of its own, which DROP TABLE would leave as it is.
        with _overwriting(self.spark, "static"):
            self.spark.createDataFrame([], CELL_SCHEMA).write.insertInto(self.qualified(name), overwrite=True)
        self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        return True

    # -- data ----------------------------------------------------------------

    def write_batch(self, batch: int, delta: DataFrame, only_changes: bool = False) -> list[str]:
        """Write one batch's delta to every table it touches.

        ``delta``: sink_table, row_key, family, qualifier, value, deleted.
        Each touched table gets its ``batch`` partition overwritten, so a
        replayed batch leaves the same state. With ``only_changes``, cells
        that already hold the written value (in rows the batch did not
        delete) and tombstones of rows without cells are left out; the
        comparison is with earlier batches only, so a replay writes the same.
        Returns the touched tables.
        """
        delta = delta.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r.sink_table for r in delta.select("sink_table").distinct().collect()]

            def write(name: str) -> None:
                part = delta.where(F.col("sink_table") == name)
                if only_changes:
                    part = self._changes_only(name, batch, part)
                self._overwrite_partition(self.qualified(name), f"batch = {int(batch)}", part, DELTA_COLUMNS)

            # Tables are independent, so their writes run as concurrent jobs.
            with ThreadPoolExecutor(max_workers=max(1, min(8, len(touched)))) as pool:
                list(pool.map(write, touched))
            return sorted(touched)
        finally:
            delta.unpersist()

    def _changes_only(self, name: str, batch: int, part: DataFrame) -> DataFrame:
        before = self.read_table(name, before=batch)
        deleted_rows = part.where(F.col("deleted")).select("row_key").distinct()
        rows_with_cells = before.select("row_key").distinct()
        cells = part.where(~F.col("deleted"))
        unchanged = cells.join(before, ["row_key", "family", "qualifier", "value"], "left_semi").join(
            deleted_rows, "row_key", "left_anti")
        changed_cells = cells.join(unchanged.select("row_key", "family", "qualifier"),
                                   ["row_key", "family", "qualifier"], "left_anti")
        tombstones = part.where(F.col("deleted")).join(rows_with_cells, "row_key", "left_semi")
        # Cut lineage: the result is written into the table it was compared with.
        return materialize(changed_cells.unionByName(tombstones))

    def read_table(self, name: str, before: int | None = None) -> DataFrame:
        """Current cells of one table: row_key, family, qualifier, value;
        with ``before``, as of the batches before that one."""
        t = self.spark.table(self.qualified(name))
        if before is not None:
            t = t.where(F.col("batch") < before)
        tomb = t.where(F.col("deleted")).groupBy("row_key").agg(F.max("batch").alias("tomb_batch"))
        cells = t.where(~F.col("deleted")).groupBy("row_key", "family", "qualifier").agg(
            F.max_by("value", "batch").alias("value"), F.max("batch").alias("cell_batch")
        )
        live = cells.join(tomb, "row_key", "left").where(
            F.col("tomb_batch").isNull() | (F.col("cell_batch") >= F.col("tomb_batch"))
        )
        return live.select("row_key", "family", "qualifier", "value")

    def compact(self, name: str, before: int | None = None) -> int | None:
        """Fold a table's batches into the newest of them.

        Only batches below ``before`` are folded, by default all but the
        latest, because that one may still be replayed and would then replace
        its partition. Afterwards nothing is left of deleted rows and
        overwritten values. The table's new content is stored aside first: if
        the job ends while the table is being replaced, the store completes it
        when it is opened again. Returns the batch that now holds the folded
        ones, or None if there are none.
        """
        batches = self.batches(name)
        folded = [b for b in batches if b < (batches[-1] if before is None and batches else before or 0)]
        if not folded:
            return None
        last = folded[-1]
        rows = self.read_table(name, before=last + 1).select("*", F.lit(False).alias("deleted"), F.lit(last).cast("long").alias("batch"))
        later = self.spark.table(self.qualified(name)).where(F.col("batch") > last)
        self._overwrite_partition(f"{_q(self.control)}.compacted", f"sink_table = '{name}'", rows.unionByName(later), [*DELTA_COLUMNS, "batch"])
        self._replace_with_compacted(name)
        return last

    def _replace_with_compacted(self, name: str) -> None:
        aside = f"{_q(self.control)}.compacted"
        rows = self.spark.table(aside).where(F.col("sink_table") == name).select(*DELTA_COLUMNS, "batch")
        with _overwriting(self.spark, "static"):
            _by_batch(rows).write.insertInto(self.qualified(name), overwrite=True)
        self._overwrite_partition(aside, f"sink_table = '{name}'", self.spark.createDataFrame([], CELL_SCHEMA), [*DELTA_COLUMNS, "batch"])
        self.spark.sql(f"ALTER TABLE {aside} DROP IF EXISTS PARTITION (sink_table = '{name}')")

    def batches(self, name: str) -> list[int]:
        """The batches that a table holds changes of, oldest first."""
        # One partition per committed batch since the last compaction.
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()
        return sorted(int(r[0].split("=", 1)[1]) for r in partitions)

    def write_history(self, deltas: DataFrame) -> None:
        """Write the deltas of many batches at once.

        ``deltas`` are those of :meth:`write_batch`, with their ``batch``.
        Batches that a table already holds are replaced.
        """
        deltas = materialize(deltas)
        names = [r.sink_table for r in deltas.select("sink_table").distinct().collect()]

        def write(name: str) -> None:
            part = _by_batch(deltas.where(F.col("sink_table") == name))
            part.select(*DELTA_COLUMNS, "batch").write.insertInto(self.qualified(name), overwrite=True)

        with _overwriting(self.spark, "dynamic"), ThreadPoolExecutor(max_workers=max(1, min(8, len(names)))) as pool:
            list(pool.map(write, names))

    def cells(self, names: list[str] | None = None) -> DataFrame:
        """Current cells of every (or the named) table, with ``sink_table``."""
        names = self.tables() if names is None else names
        frames = [self.read_table(n).select(F.lit(n).alias("sink_table"), "*") for n in names]
        if not frames:
            return self.spark.createDataFrame([], "sink_table string, row_key string, family string, "
                                                  "qualifier string, value string")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.select(*CELL_COLUMNS)

    # -- job state -----------------------------------------------------------

    def save_state(self, batch: int, rules: DataFrame, tables: DataFrame) -> None:
        """Record the rules and tables after ``batch``; this commits the batch."""
        rule_rows = rules.select(
            F.lit("rule").alias("kind"), "source_table", "sink_table", "columns", "families", "sink_row_key"
        )
        table_rows = tables.select(
            F.lit("table").alias("kind"), F.lit(None).cast("string").alias("source_table"), "sink_table",
            F.lit(None).cast("array<string>").alias("columns"), F.lit(None).cast("array<string>").alias("families"),
            F.lit(None).cast("string").alias("sink_row_key"),
        )
        commit = self.spark.createDataFrame(
            [("commit", None, None, None, None, None)],
            "kind string, source_table string, sink_table string, columns array<string>, "
            "families array<string>, sink_row_key string",
        )
        rows = rule_rows.unionByName(table_rows).unionByName(commit)
        # The new state is usually derived from the previous one; cut that
        # lineage so the write does not read the table it overwrites. One
        # partition holds a row per rule and table; without that, each batch
        # would carry on twice the partitions of the one before.
        self._commit(batch, materialize(rows.coalesce(1)))

    def keep_state(self, batch: int) -> None:
        """Commit ``batch`` with the rules and tables of the batch before it."""
        self._commit(batch, self.load_state(before=batch).rows)

    def _commit(self, batch: int, rows: DataFrame) -> None:
        # The last batch may run again, from the state before it. So the new state
        # takes the place of the one before that, and two are kept however long a
        # stream runs.
        earlier = self.load_state(before=batch)
        slot = 1 - earlier.slot if earlier else 0
        self._overwrite_partition(f"{_q(self.control)}.state", f"slot = {slot}", rows.withColumn("batch", F.lit(batch).cast("long")),
                                  [*STATE_COLUMNS, "batch"])
        self._last_state = _state_of(batch, slot, rows)

    def load_state(self, before: int | None = None) -> StoreState | None:
        """State committed by the last batch before ``before`` (any, if None)."""
        cached = self._last_state
        if cached is not None and before is not None and cached.batch < before:
            return cached
        state = self.spark.table(f"{_q(self.control)}.state")
        commits = state.where(F.col("kind") == "commit")
        if before is not None:
            commits = commits.where(F.col("batch") < before)
        last = commits.orderBy(F.desc("batch")).select("batch", "slot").first()
        if last is None:
            return None
        snap = materialize(state.where((F.col("slot") == last.slot) & (F.col("batch") == last.batch)).select(*STATE_COLUMNS))
        return _state_of(last.batch, last.slot, snap)

    def quarantine(self, batch: int, rejects: DataFrame) -> None:
        """Keep the batch's rejected records with their reason."""
        self._overwrite_partition(f"{_q(self.control)}.quarantine", f"batch = {int(batch)}", rejects,
                                  ["topic", "partition", "offset", "reason"])

    def quarantined(self) -> DataFrame:
        return self.spark.table(f"{_q(self.control)}.quarantine")


def batch_delta(cells: DataFrame, deleted_rows: DataFrame) -> DataFrame:
    """A batch's delta from its folded cells and the rows it deleted."""
    tombstones = deleted_rows.select(*ROW_KEY).distinct().select(
        *ROW_KEY, F.lit(None).cast("string").alias("family"), F.lit(None).cast("string").alias("qualifier"),
        F.lit(None).cast("string").alias("value"), F.lit(True).alias("deleted"),
    )
    return cells.select(*CELL_COLUMNS, F.lit(False).alias("deleted")).unionByName(tombstones)
