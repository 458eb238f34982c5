"""Stage the topic in two deliveries and run the streaming sync across a restart.

The first delivery holds every record below the cut offset of its partition
(taken from start_offsets); the second holds the rest. The sync runs until
the first delivery is consumed, stops, and restarts on the same checkpoint
and store after the second delivery lands.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.config import SyncConfig
from dimflow.queries.common import config_of
from dimflow.session import new_work_dir
from dimflow.sinks.store import DimensionStore
from dimflow.sources import tables as T
from dimflow.streaming.sync_stream import run_dim_sync


def _deliver(records: DataFrame, path: str) -> None:
    records.write.mode("append").parquet(path)


def _run_once(spark: SparkSession, store: DimensionStore, source: str, checkpoint: str, rules: DataFrame,
              config: SyncConfig) -> None:
    query = run_dim_sync(spark, store=store, checkpoint=checkpoint, rule_source=rules, source_path=source,
                         available_now=True, config=config)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dim_stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Cells after the streaming sync stopped between two deliveries and went on with a new store object."""
    records = T.read_topic_log(spark, folder)
    cuts = T.read_table(spark, folder, T.START_OFFSETS).select("topic", "partition", F.col("offset").alias("_cut"))
    marked = records.join(cuts, ["topic", "partition"], "left")
    first = marked.where(F.col("offset") < F.col("_cut")).drop("_cut")
    rest = marked.where(F.col("_cut").isNull() | (F.col("offset") >= F.col("_cut"))).drop("_cut")

    work = new_work_dir(spark, "resume")
    source = os.path.join(work, "source")
    checkpoint = os.path.join(work, "checkpoint")
    store = DimensionStore(spark, os.path.join(work, "store"))
    rules = T.read_table(spark, folder, T.RULE_TABLE)
    config = config_of(records)

    _deliver(first, source)
    _run_once(spark, store, source, checkpoint, rules, config)
    _deliver(rest, source)
    store = DimensionStore(spark, os.path.join(work, "store"))
    _run_once(spark, store, source, checkpoint, rules, config)
    return store.cells()
