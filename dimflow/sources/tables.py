"""Read the stored tables a job works on.

Every table is one Parquet dataset named ``<name>.parquet`` in a folder.
Reads are lazy, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TOPIC_LOG = "cdc_log"
RULE_TABLE = "table_process_dim"
START_OFFSETS = "start_offsets"
DIM_STORE = "dim_store"
RULE_EDITS = "rule_changes"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    Parsing JSON is CPU-bound; a small input stored as one row group would
    otherwise be parsed by one task. Large inputs already have many splits
    and are returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_topic_log(spark: SparkSession, folder: str, name: str = TOPIC_LOG) -> DataFrame:
    """The stored topic: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, folder, name)
