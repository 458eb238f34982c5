"""A plain-Python, record-at-a-time model of the dimension sync.

It walks records in order and mutates dictionaries, the way a single
consumer applying the feed would. Tests compare the Spark plans with it on
small inputs.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

from helpers import feed_databases

# The business and the configuration database of the stored feeds.
ADMITTED_DB = feed_databases()
RULE_TABLE = "table_process_dim"
RULE_TYPES = ("insert", "bootstrap-insert", "update", "delete")
FIELDS = [("source_table", "sourceTable"), ("sink_table", "sinkTable"), ("sink_columns", "sinkColumns"),
          ("sink_family", "sinkFamily"), ("sink_row_key", "sinkRowKey")]
NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _reject_constant(name):
    raise ValueError(name)


def parse(value):
    """The JSON object of a record value, or None."""
    if value is None:
        return None
    try:
        doc = json.loads(value, parse_float=Decimal, parse_constant=_reject_constant)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def _norm(v):
    if isinstance(v, Decimal):
        return v
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_norm(x) for x in v]
    return v


def _dump(v):
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(v[k]) for k in sorted(v)) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_dump(x) for x in v) + "]"
    if v is None:
        return "null"
    return json.dumps(v, ensure_ascii=False) if isinstance(v, str) else cell(v)


def cell(v):
    """Cell text of a JSON value; None for JSON null."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, Decimal):
        text = format(v, "f")
        if "." in text:
            text = text.rstrip("0").rstrip(".")
        if text in ("-0", ""):
            text = "0"
        return text
    return _dump(_norm(v))


def data_of(doc):
    data = doc.get("data")
    if isinstance(data, str):
        data = parse(data)
    return data if isinstance(data, dict) else None


def clean(text):
    if text is None:
        return None
    return [item.strip() for item in text.split(",") if item.strip()]


def admitted(doc):
    if doc is None:
        return False
    db = doc.get("database")
    t = doc.get("type")
    data = data_of(doc)
    return (isinstance(db, str) and db in ADMITTED_DB and t not in ("bootstrap-start", "bootstrap-complete")
            and data is not None and len(data) > 0)


def admission_reason(doc):
    if doc is None:
        return "malformed"
    db = doc.get("database")
    if not (isinstance(db, str) and db in ADMITTED_DB):
        return "database"
    if doc.get("type") in ("bootstrap-start", "bootstrap-complete"):
        return "marker"
    return "empty_data"


def rule_of(data):
    out = {}
    for snake, camel in FIELDS:
        v = cell(data.get(snake))
        if v is None:
            v = cell(data.get(camel))
        out[snake] = v
    out["columns"] = clean(out.pop("sink_columns"))
    out["families"] = clean(out.pop("sink_family"))
    return out


def s(x):
    return x if isinstance(x, str) else None


class Model:
    def __init__(self, project=True):
        self.rules = {}
        self.tables = {}  # exact name -> {row_key: {(family, qualifier): value}}
        self.project = project
        self.actions = []
        self.rule_rejects = []
        self.route_rejects = []
        self.written = []  # (position, sink, row_key, action, cells written)
        self.reasons = {}  # position -> first reason a record is not applied

    def apply_rule(self, kind, rule, pos=None):
        src, sink = rule["source_table"], rule["sink_table"]
        if kind not in RULE_TYPES:
            reason = "unknown_type"
        elif not src:
            reason = "no_source"
        elif not sink:
            reason = "no_sink"
        elif not NAME.match(sink):
            reason = "bad_sink_name"
        elif any(t != sink and t.lower() == sink.lower() for t in self.tables):
            reason = "sink_case_clash"
        elif kind != "delete" and not rule["columns"]:
            reason = "no_columns"
        elif kind != "delete" and not rule["families"]:
            reason = "no_family"
        elif kind != "delete" and not rule["sink_row_key"]:
            reason = "no_row_key"
        else:
            reason = None
        if reason:
            self.rule_rejects.append((pos, reason))
            if pos is not None:
                self.reasons[pos] = "bad_rule"
            return False
        if kind in ("delete", "update"):
            self.actions.append(("drop", sink, None, "dropped" if sink in self.tables else "missing"))
            self.tables.pop(sink, None)
        if kind != "delete":
            self.actions.append(("create", sink, ",".join(rule["families"]),
                                 "exists" if sink in self.tables else "created"))
            self.tables.setdefault(sink, {})
        if kind == "delete":
            self.rules.pop(src, None)
        else:
            self.rules[src] = rule
        return True

    def apply_data(self, doc, pos=None):
        table = s(doc.get("table"))
        if table is None:
            self.reasons[pos] = "no_table"
            return
        if table not in self.rules:
            self.reasons[pos] = "no_rule"
            return
        rule = self.rules[table]
        data = data_of(doc)
        key = cell(data.get(rule["sink_row_key"]))
        if key == "":
            key = None
        if key is None:
            self.route_rejects.append((pos, "no_row_key", rule["sink_table"]))
            self.reasons[pos] = "no_row_key"
            return
        sink = rule["sink_table"]
        if sink not in self.tables:
            self.route_rejects.append((pos, "missing_sink", sink))
            self.reasons[pos] = "missing_sink"
            return
        store = self.tables[sink]
        if doc.get("type") == "delete":
            self.written.append((pos, sink, key, "delete", {}))
            store.pop(key, None)
            return
        row = store.setdefault(key, {})
        fam = rule["families"][0]
        wrote = {}
        for q, v in data.items():
            if self.project and q not in rule["columns"]:
                continue
            text = cell(v)
            if text is not None:
                row[(fam, q)] = text
                wrote[(fam, q)] = text
        self.written.append((pos, sink, key, "upsert", wrote))
        if not row:
            store.pop(key, None)

    def run_batch(self, records):
        """records: (partition, offset, value) in any order; applies rules first."""
        seen = set()
        docs = []
        for p, o, v in sorted(records, key=lambda r: (r[0], r[1])):
            if (p, o) in seen:
                continue
            seen.add((p, o))
            doc = parse(v)
            if admitted(doc):
                docs.append(((p, o), doc))
            else:
                self.reasons[(p, o)] = admission_reason(doc)
        for pos, doc in docs:
            if doc.get("table") == RULE_TABLE:
                self.apply_rule(s(doc.get("type")), rule_of(data_of(doc)), pos)
        for pos, doc in docs:
            if doc.get("table") != RULE_TABLE:
                self.apply_data(doc, pos)

    def seed(self, rule_rows):
        for row in sorted(rule_rows, key=lambda r: r["source_table"]):
            rule = {"source_table": row["source_table"], "sink_table": row["sink_table"],
                    "columns": clean(row["sink_columns"]), "families": clean(row["sink_family"]),
                    "sink_row_key": row["sink_row_key"]}
            self.apply_rule("bootstrap-insert", rule, None)

    def load(self, rules, tables):
        """Start from rules in force and tables with cells: rules are rule
        dicts; tables map sink -> list of (row_key, family, qualifier, value)."""
        for rule in rules:
            self.rules[rule["source_table"]] = rule
        for sink, cells in tables.items():
            store = self.tables.setdefault(sink, {})
            for key, fam, q, v in cells:
                store.setdefault(key, {})[(fam, q)] = v

    def cells(self):
        return sorted(
            (sink, key, fam, q, v)
            for sink, rows in self.tables.items()
            for key, row in rows.items()
            for (fam, q), v in row.items()
        )


def feed_events(spark, folder):
    """Admitted events in record order, and the positions that only repeat an earlier message."""
    rows = {(r.partition, r.offset): r for r in spark.read.parquet(f"{folder}/cdc_log.parquet").collect()}
    seen, copies, events = set(), set(), []
    for at in sorted(rows):
        row = rows[at]
        if (row.key, row.value) in seen:
            copies.add(at)
        seen.add((row.key, row.value))
        doc = parse(row.value)
        if admitted(doc):
            events.append((at, row, doc, data_of(doc)))
    return events, copies
