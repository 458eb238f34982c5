"""Facts, anomalies, profiles and positions against a walk through the feed."""

import datetime
import os
import subprocess
import sys
from collections import Counter, defaultdict

import pytest

import model
from conftest import data_folder
from dimflow.queries import dims, feed, orders
from dimflow.session import new_work_dir
from dimflow.sources.group import ConsumerGroup


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    """The folder and its admitted events, repeated deliveries left out."""
    folder = data_folder(request.param)
    events, copies = model.feed_events(spark, folder)
    return folder, [e for e in events if e[0] not in copies]


def test_types_that_contradict_a_rows_history(spark, case):
    folder, events = case
    state, want = {}, []
    for at, _, doc, data in events:
        row = doc["database"], doc.get("table"), model.cell(data.get("id"))
        if row[1] is None or row[1] == model.RULE_TABLE or not row[2]:
            continue
        kind, before = doc.get("type"), state.get(row, "unseen")
        if (kind == "insert" and before == "present") or (kind in ("update", "delete") and before != "present"):
            want.append((*at, *row, kind, f"{kind}_{before}"))
        state[row] = {"insert": "present", "bootstrap-insert": "present", "delete": "absent"}.get(kind, before)
    assert sorted(map(tuple, feed.cdc_type_anomalies(spark, folder).collect())) == sorted(want)
    counts = Counter((w[2], w[3], w[6]) for w in want)
    assert {tuple(r)[:3]: r.events for r in feed.cdc_type_anomaly_counts(spark, folder).collect()} == counts


def test_carts_that_no_order_followed(spark, case):
    folder, events = case
    carts, bought = [], defaultdict(list)
    for at, _, doc, data in events:
        customer, time = model.cell(data.get("customer_id")), data.get("create_time")
        if doc.get("type") == "insert" and customer and time and doc.get("table") in ("cart_info", "order_info"):
            time = datetime.datetime.fromisoformat(time)
            if doc["table"] == "cart_info":
                carts.append((*at, customer, time))
            else:
                bought[customer].append(time)
    latest = max([c[3] for c in carts] + [t for times in bought.values() for t in times])
    week = datetime.timedelta(days=7)
    want = [c for c in carts if latest - c[3] >= week and not any(c[3] <= t <= c[3] + week for t in bought[c[2]])]
    assert sorted(map(tuple, orders.carts_without_order(spark, folder).collect())) == sorted(want) and want


def test_customer_profiles(spark, case):
    folder, _ = case
    m = model.Model()
    m.seed([r.asDict() for r in spark.read.parquet(f"{folder}/table_process_dim.parquet").collect()])
    m.run_batch([(r.partition, r.offset, r.value) for r in spark.read.parquet(f"{folder}/cdc_log.parquet").collect()])
    text = lambda sink: {key: {q: v for (_, q), v in row.items()} for key, row in m.tables.get(sink, {}).items()}
    customers, groups = text("dim_customer_info"), defaultdict(list)
    for key, row in text("dim_customer_label").items():
        if "customer_id" in row and "label_code" in row:
            groups[row["customer_id"], row["label_code"]].append((row.get("update_time") or "", len(key), key, row))
    want = []
    for (customer, code), rows in groups.items():
        row, who = max(rows, key=lambda r: r[:3])[3], customers.get(customer, {})
        want.append((customer, code, row.get("label_value"), row.get("update_time"), len(rows),
                     who.get("customer_name"), who.get("city"), who.get("member_level")))
    got = dims.customer_profile(spark, folder).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


# Reads on from the committed positions and commits anew, in a process of its own.
PROCESS = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import functions as F
from dimflow.session import build_session
from dimflow.sources.group import ConsumerGroup
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": sys.argv[2] + "/checkpoints"})
group = ConsumerGroup(spark, sys.argv[2] + "/group")
read = group.progress(spark.read.parquet(sys.argv[3])).cache()
print("read", read.agg(F.sum("records")).first()[0])
group.commit(int(sys.argv[4]), read.withColumnRenamed("next_offset", "offset"))
"""


def test_new_processes_start_at_the_committed_positions(spark):
    root, log = new_work_dir(spark, "group"), data_folder("sf0.001") + "/cdc_log.parquet"
    records = spark.read.parquet(log)
    ConsumerGroup(spark, root + "/group").commit(0, records.where("partition < 3").selectExpr("topic", "partition", "100L AS offset").distinct())
    expected = records.where("partition < 3 and offset >= 100").select("topic", "partition", "offset").distinct().count()
    for number, count in ((1, expected), (2, 0)):
        done = subprocess.run([sys.executable, "-c", PROCESS, os.path.dirname(os.path.dirname(os.path.abspath(__file__))), root, log,
                               str(number)], check=True, timeout=300, cwd=root, capture_output=True, text=True)
        assert f"read {count}" in done.stdout
