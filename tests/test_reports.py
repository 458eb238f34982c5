"""Reports on written events against the model's log of what it wrote."""

from collections import Counter, defaultdict

import pytest

import model
from conftest import data_folder
from dimflow.queries import dims
from dimflow.queries.common import Feed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    path = data_folder(request.param)
    feed = Feed(spark, path)
    m = model.Model()
    m.seed([r.asDict() for r in feed.rule_rows.collect()])
    m.run_batch([(r.partition, r.offset, r.value) for r in feed.records.select("partition", "offset", "value").collect()])
    return path, m


def test_fanout(spark, case):
    path, m = case
    want = defaultdict(lambda: [0, 0, 0, 0])
    for _, sink, _, action, wrote in m.written:
        if action == "delete":
            want[sink][1] += 1
        else:
            want[sink][0] += 1
            want[sink][2] += len(wrote)
    for _, _, sink in m.route_rejects:
        want[sink][3] += 1
    got = {r.sink_table: [r.upserts, r.deletes, r.cells, r.rejected] for r in dims.dim_fanout(spark, path).collect()}
    assert got == dict(want)


def test_route_rejects(spark, case):
    path, m = case
    got = sorted(((r.partition, r.offset), r.reason, r.sink_table) for r in dims.dim_route_rejects(spark, path).collect())
    assert got == sorted(m.route_rejects)


def test_deleted_rows(spark, case):
    path, m = case
    deletes = defaultdict(list)
    for pos, sink, key, action, _ in m.written:
        if action == "delete":
            deletes[(sink, key)].append(pos)
    alive = {(c[0], c[1]) for c in m.cells()}
    want = sorted((s, k, len(p), max(p)[0], max(p)[1]) for (s, k), p in deletes.items() if (s, k) not in alive)
    got = sorted(tuple(r) for r in dims.dim_deleted_rows(spark, path).collect())
    assert got == want


def test_table_stats(spark, case):
    path, m = case
    want = {}
    for sink, rows in m.tables.items():
        cells = [(k, q) for k, row in rows.items() for (_, q) in row]
        want[sink] = (len([k for k, row in rows.items() if row]), len(cells), len({q for _, q in cells}))
    got = {r.sink_table: (r.n_rows, r.n_cells, r.n_qualifiers) for r in dims.dim_table_stats(spark, path).collect()}
    assert got == want


def test_row_key_forms_add_up(spark, case):
    path, _ = case
    for r in dims.dim_row_key_forms(spark, path).collect():
        assert r.as_number + r.as_text + r.other == r.events
        assert r.keys_both <= min(r.as_number, r.as_text)


def test_mutation_counts_total_the_written_events(spark, case):
    path, m = case
    got = dims.dim_mutation_counts(spark, path).collect()
    per_sink = Counter()
    for r in got:
        per_sink[r.sink_table] += r.upserts + r.deletes
    assert dict(per_sink) == dict(Counter(sink for _, sink, _, _, _ in m.written))


def test_reject_summary_counts_the_model_reasons(spark, case):
    path, m = case
    feed = Feed(spark, path)
    table_of = {}
    for r in feed.records.select("partition", "offset", "value").collect():
        doc = model.parse(r.value)
        table_of[(r.partition, r.offset)] = model.s(doc.get("table")) if doc else None
    want = Counter((reason, table_of[pos]) for pos, reason in m.reasons.items())
    got = {(r.reason, r.table_name): r.records for r in dims.cdc_reject_summary(spark, path).collect()}
    assert got == dict(want)
