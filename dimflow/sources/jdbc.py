"""Read query results from a relational database over JDBC.

The SQL text is sent to the database, which plans and runs it. For large
results the read is split into ranges of a numeric column, one connection
and one task per range; the ranges only decide parallelism, never which
rows come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query(
    spark: SparkSession,
    url: str,
    sql: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """All rows of ``sql`` with the column types the driver reports.

    With ``partition_column`` the query is wrapped as a derived table and read
    in ``num_partitions`` ranges between the bounds (rows outside the bounds
    still come back, in the first and last range).
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", sql).load()
    return (
        reader.option("dbtable", f"({sql}) AS q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions or 1))
        .load()
    )


def query_view(spark: SparkSession, sql: str, views: dict[str, DataFrame]) -> DataFrame:
    """Run ``sql`` over DataFrames registered as temporary views.

    The same SELECT a JDBC source would run, for tables already readable by
    Spark (a replica in Parquet, or a table loaded earlier).
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    try:
        # The result is analyzed here, so the views can go right after.
        return spark.sql(sql)
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
