"""Reports on orders against a walk through the feed, one record at a time."""

import datetime
import decimal
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import model
from conftest import data_folder
from dimflow.operators import orders as O
from dimflow.plans.order_totals import OrderTotals
from dimflow.queries import orders
from dimflow.queries.common import Feed
from dimflow.session import new_work_dir
from model import feed_events


def amount_of(data):
    text = model.cell(data.get("amount"))
    try:
        return decimal.Decimal(text)
    except (decimal.InvalidOperation, TypeError):
        return None


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_orders_get_their_customer(spark, name):
    folder = data_folder(name)
    events, copies = feed_events(spark, folder)
    rows = defaultdict(dict)
    for c in spark.read.parquet(f"{folder}/dim_store.parquet").collect():
        if (c.sink_table, c.family) == ("dim_customer_info", "info"):
            rows[c.row_key][c.qualifier] = c.value
    want = []
    for at, row, doc, data in sorted(events, key=lambda e: (e[1].timestamp, e[0])):
        if doc.get("table") == "customer_info" and model.cell(data.get("id")):
            key = model.cell(data["id"])
            if doc.get("type") == "delete":
                rows.pop(key, None)
            else:
                rows[key].update({k: model.cell(v) for k, v in data.items() if v is not None})
        if doc.get("table") == "order_info" and doc.get("type") == "insert" and at not in copies:
            customer = model.cell(data.get("customer_id"))
            known = rows.get(customer, {})
            want.append((*at, model.cell(data.get("id")), customer, amount_of(data), *map(known.get, O.CUSTOMER_COLUMNS)))
    got = sorted(map(tuple, orders.orders_with_customer(spark, folder).collect()))
    assert got == sorted(want) and any(r[5] for r in got)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_totals_are_the_same_in_one_batch_and_in_several(spark, name):
    folder = data_folder(name)
    events, copies = feed_events(spark, folder)
    last = {}
    for at, _, doc, data in events:
        if doc.get("table") == "order_info" and at not in copies and model.cell(data.get("id")):
            last[model.cell(data["id"])] = doc.get("type"), data
    want = defaultdict(lambda: [0, decimal.Decimal(0)])
    for kind, data in last.values():
        if kind != "delete":
            day = data.get("create_time") and datetime.date.fromisoformat(data["create_time"][:10])
            total = want[day, model.cell(data.get("status"))]
            total[0] += 1
            total[1] += amount_of(data) or 0
    want = sorted(((*k, *v) for k, v in want.items()), key=repr)
    assert sorted(map(tuple, orders.order_daily_totals(spark, folder).collect()), key=repr) == want

    totals = OrderTotals(spark, new_work_dir(spark, "totals"))
    found = Feed(spark, folder).events_of("order_info").cache()
    for batch in (0, 1, 2, 2):  # the last one runs twice
        totals.apply(batch, found.where(F.least(F.floor(F.col("offset") / 250), F.lit(2)) == batch))
    assert sorted(map(tuple, totals.totals().collect()), key=repr) == want


def test_customer_changes_before_and_after_an_order(spark):
    # Made-up changes of one customer; places without a name are orders.
    steps = ["Ann", None, "delete", None, None, "Bea", None]
    rows = [(i, "order_info" if s is None else "customer_info", "delete" if s == "delete" else "insert",
             f'{{"id":{i if s is None else 7},"customer_id":7,"amount":1.505,"customer_name":"{s}"}}') for i, s in enumerate(steps)]
    events = spark.createDataFrame(rows, "offset long, table_name string, type string, value string").select(
        "*", F.lit(None).cast("string").alias("key"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.lit("2026-01-01 00:00:00").cast("timestamp_ntz").alias("timestamp"),
        F.expr("cast(parse_json(value) as map<string,variant>)").alias("data"))
    cells = spark.createDataFrame([("7", "city", "Bern"), ("8", "city", "Rome")], "row_key string, qualifier string, value string")
    got = O.with_customer(events, cells).orderBy("offset").select("offset", "amount", "customer_name", "city").collect()
    assert list(map(tuple, got)) == [(1, None, "Ann", "Bern"), (3, None, None, None), (4, None, None, None), (6, None, "Bea", None)]
