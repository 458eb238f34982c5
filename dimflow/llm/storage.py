"""Intermediate tables in the shared folder of the job."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.session import new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table into the shared folder and read it back.

    Later steps start from the table, so a lost executor never causes the
    steps before it to run again. The shuffle files of the writing job are
    removed as soon as the table is complete.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, label)}/rows"
    with _setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """A stored copy of ``docs`` with a number that is unique to each row, and
    the name of that column. Ids may be null or repeat; row numbers don't, and
    in a stored table they stay the same however often it is read."""
    row = free_name(docs, "row_number")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged;
    null becomes the empty string."""
    text = F.coalesce(text, F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Pure ASCII text, the usual case, takes the much faster built-in.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, letters, letters.lower()))
