"""The sync plans against the record-at-a-time model."""

import json
from collections import defaultdict

import pytest
import model
from conftest import data_folder
from dimflow.config import SyncConfig
from dimflow.operators.rules import RuleLog, rules_as_text, seed_rule_events
from dimflow.plans.sync import SyncPlan
from dimflow.queries import dims
from dimflow.queries.common import Feed
from dimflow.sources import tables as T
from helpers import rows_of


def _records(feed):
    return [(r.partition, r.offset, r.value) for r in feed.records.select("partition", "offset", "value").collect()]


def _model(feed, project=True):
    m = model.Model(project=project)
    m.seed([r.asDict() for r in feed.rule_rows.collect()])
    m.run_batch(_records(feed))
    return m


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_batch_cells_match_model(spark, folder):
    feed = Feed(spark, data_folder(folder))
    assert rows_of(feed.plan.cells()) == _model(feed).cells()


def test_store_holds_the_planned_cells(spark):
    folder = data_folder("sf0.001")
    assert rows_of(dims.dim_sync_batch(spark, folder)) == rows_of(Feed(spark, folder).plan.cells())


def test_unprojected_cells_match_model(spark):
    feed = Feed(spark, data_folder("sf0.001"), project_columns=False)
    got = rows_of(feed.plan.cells())
    assert got == _model(feed, project=False).cells()
    projected = set(rows_of(Feed(spark, data_folder("sf0.001")).plan.cells()))
    assert projected <= set(got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejects_match_model(spark, folder):
    feed = Feed(spark, data_folder(folder))
    got = {(r.partition, r.offset): r.reason for r in dims.cdc_rejects(spark, data_folder(folder)).collect()}
    assert got == _model(feed).reasons


def test_hourly_replay_matches_model_batch_by_batch(spark):
    folder = data_folder("sf0.001")
    feed = Feed(spark, folder)
    got = rows_of(dims.dim_replay_batches(spark, folder))
    rows = feed.records.select("partition", "offset", "value", "timestamp").collect()
    start = min(r.timestamp for r in rows)
    batches = defaultdict(list)
    for r in rows:
        batches[int((r.timestamp - start).total_seconds() // 3600)].append((r.partition, r.offset, r.value))
    m = model.Model()
    m.seed([r.asDict() for r in feed.rule_rows.collect()])
    for b in sorted(batches):
        m.run_batch(batches[b])
    assert got == m.cells()


def test_merge_into_store_matches_model(spark):
    folder = data_folder("sf0.001")
    feed = Feed(spark, folder)
    seed = model.Model()
    seed.seed([r.asDict() for r in feed.rule_rows.collect()])
    stored = defaultdict(list)
    for r in feed.table(T.DIM_STORE).collect():
        if r.sink_table in seed.tables:
            stored[r.sink_table].append((r.row_key, r.family, r.qualifier, r.value))
    m = model.Model()
    m.load(list(seed.rules.values()), stored)
    m.run_batch(_records(feed))
    assert rows_of(dims.dim_merge_into_store(spark, folder)) == m.cells()


def test_as_of_offset_matches_model_on_records_below_the_cuts(spark):
    folder = data_folder("sf0.001")
    feed = Feed(spark, folder)
    cuts = {(r.topic, r.partition): r.offset for r in feed.table(T.START_OFFSETS).collect()}
    rows = feed.records.select("topic", "partition", "offset", "value").collect()
    kept = [(r.partition, r.offset, r.value) for r in rows
            if (r.topic, r.partition) in cuts and r.offset < cuts[(r.topic, r.partition)]]
    m = model.Model()
    m.seed([r.asDict() for r in feed.rule_rows.collect()])
    m.run_batch(kept)
    assert rows_of(dims.dim_as_of_offset(spark, folder)) == m.cells()


def test_records_at_the_same_position_of_two_topics_both_count(spark):
    # Made-up events: each topic brings a rule and a row that lacks its key.
    def event(database, table, **data):
        return json.dumps({"database": database, "table": table, "type": "insert", "data": data})

    records = []
    for topic in ("first", "second"):
        records += [
            (topic, 0, 1, event("shop_config", "table_process_dim", source_table=topic, sink_table=f"dim_{topic}",
                                sink_columns="id,name", sink_family="info", sink_row_key="id")),
            (topic, 0, 2, event("shop", topic, id=7, name=topic)),
            (topic, 0, 3, event("shop", topic, name="no key")),
        ]
    plan = SyncPlan(spark.createDataFrame(records, "topic string, partition int, offset long, value string"),
                    config=SyncConfig("shop", "shop_config"))
    assert rows_of(plan.cells().select("sink_table", "row_key", "qualifier", "value")) == [
        ("dim_first", "7", "id", "7"), ("dim_first", "7", "name", "first"),
        ("dim_second", "7", "id", "7"), ("dim_second", "7", "name", "second")]
    assert rows_of(plan.rejects().select("topic", "offset", "reason")) == [
        ("first", 3, "no_row_key"), ("second", 3, "no_row_key")]


def test_stored_rule_rows_split_into_loaded_and_rejected(spark):
    rows = [
        ("a", "dim_a", "id,x", "info", "id"),
        ("b", "Dim_A", "id", "info", "id"),
        ("c", "dim c", "id", "info", "id"),
        ("d", "dim_d", " , ", "info", "id"),
        ("e", "dim_e", "id", "", "id"),
        ("f", "dim_f", "id", "info,extra", ""),
        ("g", "dim_g", " id , y ,", " fam ,x", "id"),
    ]
    # Made-up rule rows, one per check.
    rule_rows = spark.createDataFrame(rows, "source_table string, sink_table string, sink_columns string, "
                                            "sink_family string, sink_row_key string")
    log = RuleLog(seed_rule_events(rule_rows))
    reasons = {r.source_table: r.reason for r in log.rejected().collect()}
    assert reasons == {"b": "sink_case_clash", "c": "bad_sink_name", "d": "no_columns", "e": "no_family",
                       "f": "no_row_key"}
    loaded = {r.source_table: r for r in rules_as_text(log.latest()).collect()}
    assert set(loaded) == {"a", "g"}
    assert loaded["g"].sink_columns == "id,y" and loaded["g"].sink_family == "fam,x"


def test_merge_writes_only_changed_cells(spark):
    folder = data_folder("sf0.001")
    store = dims.merge_into_store(spark, folder)
    for name in store.tables():
        table = spark.table(store.qualified(name))
        stored = {(r.row_key, r.family, r.qualifier): r.value
                  for r in table.where("batch = 0 AND NOT deleted").collect()}
        deleted = {r.row_key for r in table.where("batch = 1 AND deleted").collect()}
        for r in table.where("batch = 1 AND NOT deleted").collect():
            key = (r.row_key, r.family, r.qualifier)
            assert r.row_key in deleted or stored.get(key) != r.value


def test_cells_and_rejects_share_one_parse(spark):
    feed = Feed(spark, data_folder("sf0.001"))
    plan = SyncPlan(feed.records, seed_rules=feed.rule_rows, explain_all=True, config=feed.config)
    kept = plan.outcomes.persist()
    try:
        for result in (plan.cells(), plan.deleted_rows(), plan.rejects()):
            # Above what is kept, nothing is parsed.
            above = result._jdf.queryExecution().withCachedData().toString()
            assert "InMemoryRelation" in above and "parse_json" not in above.split("InMemoryRelation")[0]
        assert rows_of(plan.cells()) == rows_of(feed.plan.cells())
    finally:
        kept.unpersist()
