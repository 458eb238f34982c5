"""Daily order counts and amounts, kept right batch by batch.

An order counts under the day and status of its latest row image. When that
changes, the job takes back what the order added before and adds it anew, so a
batch costs as much as it changes, not as much as all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.config import DELETE
from dimflow.lineage import materialize
from dimflow.operators import envelope as E
from dimflow.sinks.batches import BatchTable

# Sums stay exact with up to ten decimals.
AMOUNT = "decimal(38,10)"
FIELDS = ("position", "counted", "day", "status", "amount")
STATE = f"message string, order_id string, position struct<partition:int,offset:bigint>, counted boolean, day date, status string, amount {AMOUNT}"


def order_states(events: DataFrame) -> DataFrame:
    """Every event as the state it leaves its order in, with its ``message`` id.
    Events without an id are left out; a deleted order isn't counted."""
    amount = F.coalesce(E.image_text("amount").try_cast(AMOUNT), F.lit(0).cast(AMOUNT))
    return events.select(
        E.message_id().alias("message"), E.image_text("id").alias("order_id"), F.struct("partition", "offset").alias("position"),
        (~F.col("type").eqNullSafe(DELETE)).alias("counted"), E.image_time("create_time").cast("date").alias("day"),
        E.image_text("status").alias("status"), amount.alias("amount")).where(F.col("order_id") != "")


def latest(states: DataFrame) -> DataFrame:
    """The last state of each order, by partition and offset. Of several
    deliveries of a message, the first one counts."""
    once = states.groupBy("message").agg(F.min_by(F.struct("order_id", *FIELDS), "position").alias("s")).select("s.*")
    return once.groupBy("order_id").agg(F.max_by(F.struct(*FIELDS), "position").alias("state"))


class OrderTotals:
    """Totals per day and status under ``root``, extended by :meth:`apply`."""

    def __init__(self, spark: SparkSession, root: str):
        self.states = BatchTable(spark, f"{root}/states", STATE)
        self.changes = BatchTable(spark, f"{root}/changes", f"day date, status string, orders bigint, amount {AMOUNT}")

    def apply(self, batch: int, events: DataFrame) -> None:
        """Take in one batch of admitted order events.

        Only the orders in the batch are looked up in earlier ones. Running the
        same batch again changes nothing.
        """
        states = materialize(order_states(events))
        earlier = self.states.read(before=batch).drop("batch").join(states.select("order_id"), "order_id", "left_semi")
        earlier = materialize(earlier.select(*states.columns))
        now, then = latest(earlier.unionByName(states)), latest(earlier).withColumnRenamed("state", "before")
        moved = now.join(then, "order_id", "left").where(~F.col("state").eqNullSafe(F.col("before")))
        signed = moved.select(F.inline(F.array(
            F.struct(F.lit(1).alias("n"), "state"), F.struct(F.lit(-1).alias("n"), F.col("before").alias("state")))))
        changes = signed.where("state.counted").groupBy("state.day", "state.status").agg(
            F.sum("n").alias("orders"), F.sum(F.col("n") * F.col("state.amount")).cast(AMOUNT).alias("amount"))
        self.changes.write(batch, changes)
        self.states.write(batch, states)

    def totals(self) -> DataFrame:
        """Orders and amount of every day and status that has an order."""
        return self.changes.read().groupBy("day", "status").agg(
            F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("amount")).where(F.col("orders") > 0)
