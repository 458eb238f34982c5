"""A table that a job extends batch by batch, each batch in a folder of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


class BatchTable:
    """Rows of ``schema`` under ``path``. A batch that runs again replaces what
    it wrote before, so a job that failed part way can simply be repeated."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def write(self, batch: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={int(batch)}")

    def read(self, before: int | None = None) -> DataFrame:
        """All rows with their ``batch``, or those of earlier batches only. A
        table that nothing was written to is empty."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], f"{self.schema}, batch long")
        rows = self.spark.read.schema(f"{self.schema}, batch long").parquet(self.path)
        return rows if before is None else rows.where(F.col("batch") < before)
