"""Cell and row histories against a replay of the model's written events."""

import pytest

import model
from conftest import data_folder
from dimflow.queries import dims
from dimflow.queries.common import Feed


def _written(spark, folder):
    feed = Feed(spark, folder)
    m = model.Model()
    m.seed([r.asDict() for r in feed.rule_rows.collect()])
    m.run_batch([(r.partition, r.offset, r.value) for r in feed.records.select("partition", "offset", "value").collect()])
    return m.written


def _cell_history(written):
    state, out = {}, []
    for (p, o), sink, key, action, wrote in written:
        if action == "delete":
            state[(sink, key)] = {}
            continue
        row = state.setdefault((sink, key), {})
        for (fam, q), value in wrote.items():
            previous = row.get((fam, q))
            if previous != value:
                out.append((sink, key, fam, q, p, o, value, previous))
            row[(fam, q)] = value
    return sorted(out, key=repr)


def _row_versions(written):
    state, opened, count, out = {}, {}, {}, []
    for (p, o), sink, key, action, wrote in written:
        k = (sink, key)
        before = state.get(k, {})
        after = {} if action == "delete" else {**before, **wrote}
        if after == before:
            continue
        if k in opened:
            version, fp, fo, n = opened.pop(k)
            out.append((sink, key, version, fp, fo, p, o, n, action))
        if after:
            count[k] = count.get(k, 0) + 1
            opened[k] = (count[k], p, o, len(after))
        state[k] = after
    for (sink, key), (version, fp, fo, n) in opened.items():
        out.append((sink, key, version, fp, fo, None, None, n, None))
    return sorted(out, key=repr)


def test_last_cell_of_history_is_the_synced_value(spark):
    path = data_folder("sf0.001")
    history = dims.dim_cell_history(spark, path).collect()
    last = {}
    for r in sorted(history, key=lambda r: (r.partition, r.offset)):
        last[(r.sink_table, r.row_key, r.family, r.qualifier)] = r.value
    synced = {(r.sink_table, r.row_key, r.family, r.qualifier): r.value for r in Feed(spark, path).plan.cells().collect()}
    for key, value in synced.items():
        assert last[key] == value
