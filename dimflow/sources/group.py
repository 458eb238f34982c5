"""Positions of a consumer group, kept apart from any process that reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.sinks.batches import BatchTable

PARTITION = ["topic", "partition"]


class ConsumerGroup:
    """The next offset to read per topic partition, under ``root``.

    Each commit is numbered; committing the same number again replaces it. Any
    process that opens the group goes on from the last commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.commits = BatchTable(spark, root, "topic string, partition int, offset bigint")

    def commit(self, number: int, positions: DataFrame) -> None:
        """Keep ``offset``, the next to read, for each of these partitions."""
        self.commits.write(number, positions.select(*PARTITION, "offset").coalesce(1))

    def committed(self) -> DataFrame:
        """The position that was committed last, per partition."""
        return self.commits.read().groupBy(*PARTITION).agg(F.max_by("offset", "batch").alias("offset"))

    def progress(self, records: DataFrame) -> DataFrame:
        """What reading the topic from the committed positions gives, per partition.

        A partition without a position starts behind its last record, like a
        new subscriber. Returns ``start_offset``, the number of ``records`` from
        there on, each position once, and ``next_offset`` to commit afterwards.
        """
        starts = self.committed().withColumnRenamed("offset", "_committed")
        latest = records.groupBy(*PARTITION).agg(F.max("offset").alias("_last")).join(starts, PARTITION, "full")
        start = F.coalesce("_committed", F.col("_last") + 1)
        known = latest.select(*PARTITION, start.alias("start_offset"), "_last")
        # One row per partition of the topic, so Spark broadcasts this side.
        read = records.select(*PARTITION, "offset").join(known.drop("_last"), PARTITION).where(
            F.col("offset") >= F.col("start_offset")).distinct().groupBy(*PARTITION).agg(F.count("*").alias("records"))
        return known.join(read, PARTITION, "left").select(
            *PARTITION, "start_offset", F.coalesce("records", F.lit(0)).alias("records"),
            F.greatest("start_offset", F.col("_last") + 1).alias("next_offset"))
