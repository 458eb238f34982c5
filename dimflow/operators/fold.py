"""Fold cell writes and row deletes into dimension cells.

A cell holds the last non-null value written to it after its row's last
delete; a row exists while it has a cell. Null or absent columns in a later
write leave the stored value, so taking the latest whole row per key would
be wrong.

The sync folds in one pass (:func:`fold_mutations`): writes and delete
markers come out of the same generator, the latest value per cell and the
last delete per row are aggregated map-side before the shuffle, and a window
over each row's few aggregated entries drops cells older than the row's last
delete. A key that takes a third of all changes therefore reaches the
shuffle as one partial row per task per cell. :func:`fold` does the same
from separate cell and delete inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_KEY = ["sink_table", "row_key", "family", "qualifier"]
ROW_KEY = ["sink_table", "row_key"]
CELL_COLUMNS = CELL_KEY + ["value"]


def seq_of(batch: str = "batch", partition: str = "partition", offset: str = "offset"):
    """Order of changes: batch, then topic partition, then offset."""
    return F.struct(F.col(batch).cast("long").alias("b"), F.col(partition).cast("int").alias("p"),
                    F.col(offset).cast("long").alias("o"))


def latest_values(cells: DataFrame) -> DataFrame:
    """Last written value per cell, with the position that wrote it (``seq``)."""
    return cells.groupBy(*CELL_KEY).agg(
        F.max_by("value", "seq").alias("value"),
        F.max("seq").alias("seq"),
    )


def last_deletes(deletes: DataFrame) -> DataFrame:
    """Position of each row's last delete."""
    return deletes.groupBy(*ROW_KEY).agg(F.max("seq").alias("deleted_seq"))


def fold(cells: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """Final cells from cell writes and row deletes.

    ``cells``: sink_table, row_key, family, qualifier, value, seq (non-null
    values only). ``deletes``: sink_table, row_key, seq.
    """
    latest = latest_values(cells)
    if deletes is None:
        return latest.select(*CELL_COLUMNS)
    dels = last_deletes(deletes)
    joined = latest.join(dels, ROW_KEY, "left")
    return joined.where(F.col("deleted_seq").isNull() | (F.col("seq") > F.col("deleted_seq"))).select(*CELL_COLUMNS)


def fold_mutations(mutations: DataFrame) -> DataFrame:
    """Final cells from one stream of mutations, in a single pass.

    ``mutations``: sink_table, row_key, family, qualifier, value, seq, where
    a row delete is a marker with null family and qualifier. Per cell (and
    per row's markers) the latest value and position are aggregated
    map-side; a window over each row's aggregated entries, a few per row
    whatever the row's share of the feed, then finds the last delete.
    """
    marked = _with_last_delete(mutations, [])
    return marked.where(_ALIVE).select(*CELL_COLUMNS)


# Cells written after their row's last delete.
_ALIVE = "qualifier IS NOT NULL AND (deleted_seq IS NULL OR seq > deleted_seq)"


def _with_last_delete(mutations: DataFrame, within: list[str]) -> DataFrame:
    latest = mutations.groupBy(*within, *CELL_KEY).agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")
    )
    row = Window.partitionBy(*within, *ROW_KEY)
    last_delete = F.max(F.when(F.col("qualifier").isNull(), F.col("seq"))).over(row)
    return latest.withColumn("deleted_seq", last_delete)


def batch_deltas(mutations: DataFrame) -> DataFrame:
    """What each ``batch`` by itself writes: its cells, and a row with
    ``deleted`` for every row it deleted. Takes :func:`fold_mutations`' input."""
    marked = _with_last_delete(mutations, ["batch"])
    return marked.where(f"qualifier IS NULL OR {_ALIVE}").select(
        *CELL_COLUMNS, F.col("qualifier").isNull().alias("deleted"), "batch")


def delete_rows(stored: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    """Stored cells minus every row that has a delete, in all families.

    Unknown keys delete nothing; keys compare as exact text.
    """
    keys = deleted_keys.select(*ROW_KEY).distinct()
    return stored.join(keys, ROW_KEY, "left_anti")
