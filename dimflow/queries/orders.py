"""Reports on orders in the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators import facts
from dimflow.operators import orders as O
from dimflow.plans.order_totals import OrderTotals
from dimflow.queries.common import Feed
from dimflow.session import new_work_dir
from dimflow.sources import tables as T


def orders_with_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each new order with its customer's attributes as they were when it arrived."""
    feed = Feed(spark, folder)
    cells = feed.table(T.DIM_STORE).where((F.col("sink_table") == "dim_customer_info") & (F.col("family") == "info"))
    return O.with_customer(feed.events_of(O.ORDERS, O.CUSTOMERS), cells)


def order_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and amounts per day and status, each order under its latest image."""
    totals = OrderTotals(spark, new_work_dir(spark, "order-totals"))
    totals.apply(0, Feed(spark, folder).events_of(O.ORDERS))
    return totals.totals()


def carts_without_order(spark: SparkSession, folder: str) -> DataFrame:
    """Cart additions that no order followed within a week."""
    return facts.carts_without_order(Feed(spark, folder).events_of(facts.CARTS, O.ORDERS))
