"""Change history of dimension cells and rows, replayed from written events.

Both histories are ordered scans per cell or per row. They use the chunked
scans of :mod:`dimflow.operators.scans`, so a row that takes a large share
of all changes is still split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.config import DELETE
from dimflow.operators.scans import running

ROW = ["sink_table", "row_key"]
CELL = ["sink_table", "row_key", "family", "qualifier"]


def _pos():
    return F.struct(F.col("partition").alias("p"), F.col("offset").alias("o"))


def cell_history(written: DataFrame) -> DataFrame:
    """Every change of every cell: the writing position, value and the value it replaced.

    ``written``: written events of one batch, one per position, with
    partition, offset, sink_table, row_key, family, action, items.
    A write of the value a cell already holds is not a change; after a row
    delete the previous value is null.
    """
    writes = written.where(F.col("action") != DELETE).select(*ROW, "family", "partition", "offset", F.inline("items")).select(
        *CELL, "partition", "offset", "value"
    )
    deletes = written.where(F.col("action") == DELETE).select(*ROW, "partition", "offset")
    row_events = writes.select(*ROW, "partition", "offset").distinct().withColumn(
        "_del", F.lit(None).cast("struct<p:int,o:bigint>")
    ).unionByName(deletes.withColumn("_del", _pos()))
    last_delete = running(row_events, ROW, "_del", "_last_delete", how="max")
    last_delete = last_delete.where(F.col("_del").isNull()).select(*ROW, "partition", "offset", "_last_delete")
    with_prev = running(writes.withColumn("_w", F.struct(_pos().alias("pos"), F.col("value").alias("v"))),
                        CELL, "_w", "_prev", how="last")
    joined = with_prev.join(last_delete, [*ROW, "partition", "offset"], "left")
    alive = F.col("_prev").isNotNull() & (F.col("_last_delete").isNull() | (F.col("_prev.pos") > F.col("_last_delete")))
    previous = F.when(alive, F.col("_prev.v"))
    out = joined.select(*CELL, "partition", "offset", "value", previous.alias("previous"))
    return out.where(F.col("previous").isNull() | (F.col("previous") != F.col("value")))


def row_versions(written: DataFrame, history: DataFrame) -> DataFrame:
    """Versions of each row: one per state-changing upsert, closed by the
    next state-changing upsert or delete.

    ``history`` is :func:`cell_history` of the same ``written`` events.
    """
    upserts = history.groupBy(*ROW, "partition", "offset").agg(
        F.count(F.when(F.col("previous").isNull(), 1)).alias("_born")
    ).withColumn("_kind", F.lit("upsert"))
    deletes = written.where(F.col("action") == DELETE).select(*ROW, "partition", "offset").dropDuplicates().withColumn(
        "_born", F.lit(0).cast("long")
    ).withColumn("_kind", F.lit("delete"))
    events = upserts.unionByName(deletes)
    # Cells after each event: cells born since the row's last delete.
    events = running(events, ROW, "_born", "_born_total", how="sum", inclusive=True)
    events = events.withColumn("_base", F.when(F.col("_kind") == "delete", F.col("_born_total")))
    events = running(events, ROW, "_base", "_base_before", how="max")
    events = events.withColumn("_cells", F.col("_born_total") - F.coalesce(F.col("_base_before"), F.lit(0)))
    # A delete of a row without cells changes nothing.
    changing = events.where((F.col("_kind") == "upsert") | (F.col("_cells") > 0)).select(
        *ROW, "partition", "offset", "_kind", F.col("_cells").alias("n_cells"), F.lit(1).alias("_one"),
        F.when(F.col("_kind") == "upsert", 1).otherwise(0).alias("_is_upsert"),
    )
    changing = running(changing, ROW, "_one", "_idx", how="sum", inclusive=True)
    changing = running(changing, ROW, "_is_upsert", "version", how="sum", inclusive=True)
    nxt = changing.select(
        *ROW, (F.col("_idx") - 1).alias("_idx"), F.col("partition").alias("to_partition"),
        F.col("offset").alias("to_offset"), F.col("_kind").alias("closed_by"),
    )
    versions = changing.where(F.col("_kind") == "upsert").join(nxt, [*ROW, "_idx"], "left")
    return versions.select(
        *ROW, F.col("version").cast("int").alias("version"), F.col("partition").alias("from_partition"),
        F.col("offset").alias("from_offset"), "to_partition", "to_offset", F.col("n_cells").cast("int").alias("n_cells"),
        "closed_by",
    )
