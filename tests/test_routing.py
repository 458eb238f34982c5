"""Each step from an admitted event to a cell against the model's rules."""

import pytest

import model
from pyspark.sql import functions as F
from conftest import data_folder
from dimflow.operators.routing import mutation_rows
from dimflow.queries import dims


@pytest.fixture(scope="module")
def case(spark):
    """The folder, the admitted events, and those with a rule as (position, type, rule, row image, row key)."""
    folder = data_folder("odd")
    records = [(r.partition, r.offset, r.value) for r in spark.read.parquet(f"{folder}/cdc_log.parquet").collect()]
    m = model.Model(project=False)
    m.seed([r.asDict() for r in spark.read.parquet(f"{folder}/table_process_dim.parquet").collect()])
    m.run_batch(records)
    events, _ = model.feed_events(spark, folder)
    routed = []
    for at, _, doc, data in events:
        if doc.get("table") in m.rules and doc["table"] != model.RULE_TABLE:
            rule = m.rules[doc["table"]]
            routed.append((at, model.s(doc.get("type")), rule, data, model.cell(data.get(rule["sink_row_key"])) or None))
    return folder, m, events, routed


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_route_key_and_action(spark, case):
    folder, _, _, routed = case
    assert rows(dims.dim_route(spark, folder)) == sorted(
        ((*at, rule["source_table"], rule["sink_table"], rule["families"][0]) for at, _, rule, _, _ in routed), key=repr)
    assert rows(dims.dim_row_key(spark, folder)) == sorted(
        ((*at, rule["sink_table"], key) for at, _, rule, _, key in routed), key=repr)
    assert rows(dims.dim_classify_op(spark, folder)) == sorted(
        ((*at, kind, "delete" if kind == "delete" else "upsert") for at, kind, _, _, _ in routed), key=repr)


def test_cells_and_their_last_values(spark, case):
    folder, _, _, routed = case
    cells = [(*at, rule["sink_table"], key, rule["families"][0], name, model.cell(value))
             for at, kind, rule, data, key in routed if kind != "delete" and key
             for name, value in data.items() if name in rule["columns"] and value is not None]
    assert rows(dims.dim_cells(spark, folder)) == sorted(cells, key=repr)
    last = {cell[2:6]: cell[6] for cell in sorted(cells, key=lambda c: c[:2])}
    assert rows(dims.dim_upsert(spark, folder)) == sorted(((*k, v) for k, v in last.items()), key=repr)


def test_deletes_and_all_columns(spark, case):
    folder, m, _, routed = case
    gone = {(rule["sink_table"], key) for _, kind, rule, _, key in routed if kind == "delete" and key}
    stored = [(c.sink_table, c.row_key, c.family, c.qualifier, c.value) for c in spark.read.parquet(f"{folder}/dim_store.parquet").collect()]
    assert rows(dims.dim_delete(spark, folder)) == sorted((c for c in stored if c[:2] not in gone), key=repr)
    assert rows(dims.dim_sync_unprojected(spark, folder)) == sorted(m.cells(), key=repr)


def test_items_are_computed_once(spark):
    # Made-up events: an upsert of two cells, one of none and a delete.
    events = spark.createDataFrame(
        [("a", "upsert", ["x", "y"]), ("b", "upsert", []), ("c", "delete", [None])], "row_key string, action string, names array<string>")
    items = F.transform("names", lambda name: F.struct(name.alias("qualifier"), F.upper(name).alias("value")))
    written = events.select(
        F.lit(0).alias("batch"), F.lit("t").alias("sink_table"), "row_key", F.lit("f").alias("family"), F.lit(1).alias("seq"), "action",
        items.alias("items"))
    rows = mutation_rows(written)
    assert rows.selectExpr("row_key", "qualifier", "value").collect() == [("a", "x", "X"), ("a", "y", "Y"), ("c", None, None)]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("transform(") == 1
