"""Customer profiles from the label and customer dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_rows(cells: DataFrame, sink: str, columns: list[str]) -> DataFrame:
    """``row_key`` and the cells of ``columns``, one row per row of ``sink``."""
    mine = cells.where((F.col("sink_table") == sink) & F.col("qualifier").isin(columns))
    return mine.groupBy("row_key").agg(*[F.max(F.when(F.col("qualifier") == c, F.col("value"))).alias(c) for c in columns])


def customer_profiles(cells: DataFrame, labels: str = "dim_customer_label", customers: str = "dim_customer_info") -> DataFrame:
    """The current value of every label of every customer, with who the customer is.

    ``cells`` are those of both sink tables. A label row counts if it has a
    customer and a code. Of several for one code, the one updated last is
    current (by text; a missing time comes first), then the one with the longest
    and greatest row key, which for numbers is the newest row.
    """
    rows = as_rows(cells, labels, ["customer_id", "label_code", "label_value", "update_time"]).where(
        F.col("customer_id").isNotNull() & F.col("label_code").isNotNull())
    newest = F.struct("update_time", F.length("row_key").alias("size"), "row_key")
    current = rows.groupBy("customer_id", "label_code").agg(
        F.max_by(F.struct("label_value", "update_time"), newest).alias("current"), F.count("*").alias("n_labels"))
    known = as_rows(cells, customers, ["customer_name", "city", "member_level"]).withColumnRenamed("row_key", "customer_id")
    return current.join(known, "customer_id", "left").select(
        "customer_id", "label_code", "current.label_value", "current.update_time", "n_labels", "customer_name", "city",
        "member_level")
