"""Events of the change feed that are facts of the business."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.config import INSERT, UPDATE
from dimflow.functions.times import ntz_to_epoch_micros
from dimflow.operators import envelope as E
from dimflow.operators.orders import CUSTOMERS, ORDERS
from dimflow.operators.scans import carried

CARTS = "cart_info"
PAYMENTS = "payment_info"
ORDER_LINES = "order_detail"

# Topic of a fact, and the table, change type and status (if one is asked for) that make it.
FACT_TOPICS = (
    ("dwd_trade_cart_add", CARTS, INSERT, None),
    ("dwd_trade_order_detail", ORDER_LINES, INSERT, None),
    ("dwd_trade_order_cancel", ORDERS, UPDATE, "cancelled"),
    ("dwd_trade_order_payment_success", PAYMENTS, UPDATE, "paid"),
    ("dwd_user_register", CUSTOMERS, INSERT, None),
)
FACT_TABLES = tuple(table for _, table, _, _ in FACT_TOPICS)


def fact_topic() -> Column:
    """The topic an admitted event goes to; null if it is no fact."""
    def add(chosen: Column, fact: tuple) -> Column:
        topic, table, change, status = fact
        met = (F.col("table_name") == table) & (F.col("type") == change)
        return F.when(met if status is None else met & (E.image_text("status") == status), topic).otherwise(chosen)

    return reduce(add, FACT_TOPICS, F.lit(None).cast("string"))


def fact_messages(events: DataFrame) -> DataFrame:
    """One message per fact: ``out_topic``, ``key`` (its row's id), ``value`` as
    captured, and the position it came from. Events without an id are no facts."""
    facts = events.select("*", fact_topic().alias("out_topic"), E.image_text("id").alias("row_key")).where(
        F.col("out_topic").isNotNull() & (F.col("row_key") != ""))
    return E.first_deliveries(facts, ["out_topic", F.col("row_key").alias("key"), "value", "partition", "offset"])


def carts_without_order(events: DataFrame, days: int = 7) -> DataFrame:
    """Cart additions that no order of the same customer followed within ``days``.

    An order at the very time of the addition, or exactly ``days`` later, counts.
    Additions whose time to order wasn't over at the latest time in ``events``
    are left out. So are events without a customer or a valid time.
    """
    moments = E.first_deliveries(
        events.where((F.col("type") == INSERT) & F.col("table_name").isin(CARTS, ORDERS)),
        ["partition", "offset", E.image_text("customer_id").alias("customer_id"), E.image_time("create_time").alias("at"),
         (F.col("table_name") == CARTS).alias("is_cart")]).where((F.col("customer_id") != "") & F.col("at").isNotNull())
    latest = moments.agg(F.max("at")).first()[0]
    # From the latest moment back, the last order seen is the next one in time.
    backwards = moments.select(
        "*", (-ntz_to_epoch_micros(F.col("at"))).alias("back"),
        F.when(~F.col("is_cart"), F.col("at")).alias("next_order"))
    seen = carried(backwards, ["customer_id"], ["back", "is_cart", "partition", "offset"], ["next_order"])
    window = F.make_dt_interval(F.lit(days))
    over = F.col("at") + window <= F.lit(latest and str(latest)).cast("timestamp_ntz")
    missed = F.col("next_order").isNull() | (F.col("next_order") > F.col("at") + window)
    return seen.where(F.col("is_cart") & over & missed).select("partition", "offset", "customer_id", F.col("at").alias("added_at"))
