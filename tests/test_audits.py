"""Feed audits without reference SQL, against plain Python over the records."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal, InvalidOperation

import pytest

import model
from conftest import data_folder
from dimflow.queries import dims, feed as Q
from dimflow.queries.common import Feed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    path = data_folder(request.param)
    f = Feed(spark, path)
    rows = f.records.select("topic", "partition", "offset", "value", "timestamp").distinct().collect()
    events = []
    for r in rows:
        doc = model.parse(r.value)
        if model.admitted(doc):
            events.append((r, doc))
    return path, f, events


def test_null_updates(spark, case):
    path, _, events = case
    want = set()
    for r, doc in events:
        old = doc.get("old")
        if doc.get("type") != "update" or not isinstance(old, dict):
            continue
        data = model.data_of(doc)
        for column, value in data.items():
            if value is None and old.get(column) is not None:
                want.add((r.partition, r.offset, doc.get("table"), model.cell(data.get("id")), column,
                          model.cell(old[column])))
    got = {tuple(x) for x in Q.cdc_null_updates(spark, path).collect()}
    assert got == want


def test_arrival_lag(spark, case):
    path, _, events = case
    lags = defaultdict(list)
    for r, doc in events:
        ts = doc.get("ts")
        if isinstance(doc.get("table"), str) and isinstance(ts, (int, Decimal)) and not isinstance(ts, bool):
            delta = r.timestamp - datetime(1970, 1, 1)
            epoch = Decimal(delta.days * 86400 + delta.seconds) + Decimal(delta.microseconds) / 10**6
            lags[doc["table"]].append(epoch - Decimal(str(ts)))
    got = {x.table_name: x for x in Q.cdc_arrival_lag(spark, path).collect()}
    assert set(got) == set(lags)
    for table, values in lags.items():
        g = got[table]
        assert g.events == len(values)
        assert g.min_lag == pytest.approx(float(min(values)), abs=1e-6)
        assert g.max_lag == pytest.approx(float(max(values)), abs=1e-6)
        assert g.mean_lag == pytest.approx(float(sum(values) / len(values)), abs=1e-6)
        assert g.over_1h == sum(1 for v in values if v > 3600)
    quantiles = {x.table_name: x for x in Q.cdc_lag_quantiles_approx(spark, path).collect()}
    assert set(quantiles) == set(lags)
    for table, values in lags.items():
        ordered = sorted(float(v) for v in values)
        n = len(ordered)
        for q, got_value in [(0.5, quantiles[table].p50), (0.9, quantiles[table].p90), (0.99, quantiles[table].p99)]:
            rank_low = sum(1 for v in ordered if v < got_value - 1e-6)
            rank_high = sum(1 for v in ordered if v <= got_value + 1e-6)
            assert rank_low <= (q + 0.01) * n + 1 and rank_high >= (q - 0.01) * n


def _keyed(events, include_rules=True):
    out = []
    for r, doc in events:
        table = doc.get("table")
        if doc.get("database") != model.ADMITTED_DB[0] or not include_rules and table == "table_process_dim":
            continue
        key = model.cell(model.data_of(doc).get("id"))
        if key is not None:
            out.append((table, key))
    return out


def test_distinct_keys_within_five_percent(spark, case):
    path, _, events = case
    exact = defaultdict(set)
    for table, key in _keyed(events):
        if table is not None:
            exact[table].add(key)
    got = {x.table_name: x.approx_keys for x in Q.cdc_distinct_keys_approx(spark, path).collect()}
    assert set(got) == set(exact)
    for table, keys in exact.items():
        assert abs(got[table] - len(keys)) <= 0.05 * len(keys)


def test_heavy_hitters_bounds(spark, case):
    path, _, events = case
    counts = Counter(_keyed(events, include_rules=False))
    n = sum(counts.values())
    got = {(x.table_name, x.row_key): x.approx_events for x in Q.cdc_hot_keys_approx(spark, path).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if key in got:
            assert c >= 0.005 * n
            assert abs(got[key] - c) <= 0.001 * n


def test_project_columns(spark, case):
    path, f, events = case
    m = model.Model()
    m.seed([r.asDict() for r in f.rule_rows.collect()])
    m.run_batch([(r.partition, r.offset, r.value) for r, _ in events])
    got = {(x.partition, x.offset): (x.kept_columns, x.n_dropped) for x in dims.dim_project_columns(spark, path).collect()}
    routed = {}
    for r, doc in events:
        table = doc.get("table")
        if table == "table_process_dim" or table not in m.rules:
            continue
        cols = m.rules[table]["columns"]
        keys = list(model.data_of(doc))
        routed[(r.partition, r.offset)] = (",".join(sorted(k for k in keys if k in cols)),
                                           sum(1 for k in keys if k not in cols))
    assert got == routed


def test_wide_and_typed_views_follow_the_cells(spark, case):
    path, f, _ = case
    cells = defaultdict(dict)
    for sink, key, _, q, v in Feed(spark, path).plan.cells().collect():
        cells[(sink, key)][q] = v
    wide = {x.row_key: x.asDict() for x in dims.dim_wide_view(spark, path).collect()}
    for (sink, key), row in cells.items():
        if sink == "dim_customer_info":
            for column in ("id", "customer_name", "gender", "city", "member_level", "status"):
                assert wide[key][column] == row.get(column)
    typed = {x.row_key: x for x in dims.dim_typed_view(spark, path).collect()}
    for (sink, key), row in cells.items():
        if sink != "dim_customer_label":
            continue
        t = typed[key]
        text = row.get("weight")
        try:
            value = Decimal(text) if text is not None else None
        except InvalidOperation:
            value = None
        if value is not None and (value.as_tuple().exponent < -4 or abs(value) >= 10 ** 6):
            value = None
        assert t.weight == value
        assert t.label_value == row.get("label_value")
