"""Orders in the change feed: who placed them, and what they add up to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.config import DELETE, INSERT
from dimflow.operators import envelope as E
from dimflow.operators.scans import carried

ORDERS = "order_info"
CUSTOMERS = "customer_info"
CUSTOMER_COLUMNS = ("customer_name", "city", "member_level")


def exact_decimal(text: Column, precision: int, scale: int) -> Column:
    """Text of a number that fits the decimal type exactly, else null."""
    fits = text.rlike(rf"^[+-]?0*\d{{1,{precision - scale}}}(\.\d{{1,{scale}}}0*)?$")
    return F.when(fits, text.try_cast(f"decimal({precision},{scale})"))


def with_customer(events: DataFrame, customer_cells: DataFrame) -> DataFrame:
    """Each new order with its customer's attributes just before it arrived.

    ``events`` are admitted events of orders and customers; ``customer_cells``
    (row_key, qualifier, value) are the customer rows before the first of them.
    Customer events apply in order of arrival: a delete removes the row, others
    set their non-null columns. An order keeps null where there is no value.
    """
    def box(value: Column) -> Column:
        """Tells "is null now" from "doesn't change"."""
        return F.struct(value.alias("v"))

    order = ["stage", "timestamp", "partition", "offset"]
    nothing = F.lit(None).cast("struct<v:string>")
    orders = E.first_deliveries(
        events.where((F.col("table_name") == ORDERS) & (F.col("type") == INSERT)),
        ["timestamp", "partition", "offset", E.image_text("id").alias("order_id"),
         E.image_text("customer_id").alias("customer_id"), E.image_text("amount").alias("amount")],
    )
    steps = orders.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.lit(1).alias("stage"), "timestamp", "partition", "offset", "order_id", "amount",
        F.lit(True).alias("is_order"), *[nothing.alias(c) for c in CUSTOMER_COLUMNS])
    not_order = [F.lit(None).cast("string").alias("order_id"), F.lit(None).cast("string").alias("amount"),
                 F.lit(False).alias("is_order")]
    changes = events.where(F.col("table_name") == CUSTOMERS).select(
        E.image_text("id").alias("customer_id"), F.lit(1).alias("stage"), "timestamp", "partition", "offset", *not_order,
        *[F.when(F.col("type").eqNullSafe(DELETE), box(F.lit(None).cast("string")))
          .when(E.image_text(c).isNotNull(), box(E.image_text(c))).alias(c) for c in CUSTOMER_COLUMNS],
    ).where(F.col("customer_id") != "")
    start = customer_cells.where(F.col("qualifier").isin(*CUSTOMER_COLUMNS)).groupBy(F.col("row_key").alias("customer_id")).agg(
        *[F.max(F.when(F.col("qualifier") == c, box(F.col("value")))).alias(c) for c in CUSTOMER_COLUMNS]).select(
        "customer_id", F.lit(0).alias("stage"), F.lit(None).cast("timestamp_ntz").alias("timestamp"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"), *not_order, *CUSTOMER_COLUMNS)
    known = carried(steps.unionByName(changes).unionByName(start), ["customer_id"], order, list(CUSTOMER_COLUMNS))
    columns = ["partition", "offset", "order_id", "customer_id", exact_decimal(F.col("amount"), 18, 2).alias("amount")]
    found = known.where("is_order").select(*columns, *[F.col(c)["v"].alias(c) for c in CUSTOMER_COLUMNS])
    nobody = orders.where(F.col("customer_id").isNull()).select(
        *columns, *[F.lit(None).cast("string").alias(c) for c in CUSTOMER_COLUMNS])
    return found.unionByName(nobody)
