"""Publish messages to a topic.

Kafka is the production target. The producer runs with idempotence on, so a
retried send doesn't duplicate a message; a retried Spark task does send its
messages again. Offline, a folder of Parquet
files partitioned by output partition stands in for the topic: Spark's
commit protocol publishes each job's files once, so a retried task or job
leaves no duplicates either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.scans import running


def to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str | None = None, order: list[str] | None = None) -> None:
    """Send ``key`` (nullable) and ``value`` to a Kafka topic.

    Without ``topic``, each message names its own in ``out_topic``. A ``key_seq``
    goes along as the header ``seq``, so that readers can tell a message that a
    retried task sent again. With ``order``, one task sends all messages of a
    key, in that order.
    """
    if order:
        messages = messages.repartition("key").sortWithinPartitions(*order)
    cols = [F.col("value").cast("string").alias("value")]
    if topic is None:
        cols.append(F.col("out_topic").alias("topic"))
    if "key_seq" in messages.columns:
        seq = F.col("key_seq").cast("string").cast("binary")
        cols.append(F.array(F.struct(F.lit("seq").alias("key"), seq.alias("value"))).alias("headers"))
    if "key" in messages.columns:
        cols.insert(0, F.col("key").cast("string").alias("key"))
    writer = (
        messages.select(*cols)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.enable.idempotence", "true")
        .option("kafka.acks", "all")
    )
    (writer if topic is None else writer.option("topic", topic)).save()


def output_partition(key, partitions: int):
    """Equal keys go to the same output partition."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def to_file_topic(messages: DataFrame, path: str, partitions: int, order: list[str] | None = None) -> None:
    """Write messages as a file topic with ``partitions`` output partitions.

    With a ``key`` column, equal keys share an output partition and each
    message gets its ``position`` within the partition, from 0. ``order``
    names the columns with the source partition and offset to follow.
    Without a key, messages are spread evenly.
    """
    if "key" in messages.columns and order:
        partition, offset = order
        sent = messages.select("key", "value", output_partition(F.col("key"), partitions).alias("output"),
                               F.col(partition).alias("partition"), F.col(offset).alias("offset"), F.lit(1).alias("one"))
        parted = running(sent, ["output"], "one", "position", how="sum").select(
            "key", "value", F.col("output").alias("partition"), F.col("position").cast("long").alias("position"))
    else:
        parted = messages.withColumn("partition", F.pmod(F.monotonically_increasing_id(), F.lit(partitions)).cast("int"))
    parted.write.mode("overwrite").partitionBy("partition").parquet(path)


def numbered_per_key(messages: DataFrame) -> DataFrame:
    """Messages with ``key_seq``: 1, 2, ... within a topic and key, by the
    partition and offset they came from. A repeated run gives the same numbers."""
    return running(messages.withColumn("_one", F.lit(1)), ["out_topic", "key"], "_one", "key_seq", how="sum",
                   inclusive=True).withColumn("key_seq", F.col("key_seq").cast("long")).drop("_one")


def to_file_topics(messages: DataFrame, path: str, partitions: int) -> None:
    """Write messages (``out_topic``, ``key``, ``key_seq``, ``value``) to several
    file topics at once. Equal keys share an output partition of their topic."""
    parted = messages.select("out_topic", output_partition(F.col("key"), partitions).alias("output"), "key", "key_seq", "value")
    parted.write.mode("overwrite").partitionBy("out_topic", "output").parquet(path)


def read_file_topic(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
