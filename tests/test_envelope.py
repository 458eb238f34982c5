"""Admission and cell text on hand-written records (made up for the test)."""

import json

import pytest

from dimflow.config import SyncConfig
from dimflow.operators import envelope as E

SHOP = SyncConfig("shop", "shop_config")

# (admitted?, value) - single records, each at its own position.
ADMISSION = [
    (True, '{"database":"shop","table":"t","type":"insert","data":{"id":1}}'),
    (True, '{"database":"shop_config","table":"t","type":"update","data":{"id":1}}'),
    (True, '{"database":"shop","table":"t","type":"bootstrap-insert","data":{"id":1}}'),
    (True, '{"database":"shop","table":"t","data":{"id":1}}'),
    (True, '{"database":"shop","table":"t","type":"insert","data":"{\\"id\\":1}"}'),
    (True, '{"database":"shop","table":"t","type":"insert","data":{"id":null}}'),
    (True, '{"database":"shop","type":"insert","data":{"id":1}}'),
    (False, '{"database":"other","table":"t","type":"insert","data":{"id":1}}'),
    (False, '{"database":"Shop","table":"t","type":"insert","data":{"id":1}}'),
    (False, '{"table":"t","type":"insert","data":{"id":1}}'),
    (False, '{"database":"shop","table":"t","type":"bootstrap-start","data":{"id":1}}'),
    (False, '{"database":"shop","table":"t","type":"bootstrap-complete","data":{"id":1}}'),
    (False, '{"database":"shop","table":"t","type":"insert","data":{}}'),
    (False, '{"database":"shop","table":"t","type":"insert"}'),
    (False, '{"database":"shop","table":"t","type":"insert","data":[1]}'),
    (False, '{"database":"shop","table":'),
    (False, "[1]"),
    (False, ""),
    (False, None),
    (False, "{'database':'shop','table':'t','type':'insert','data':{'id':1}}"),
]


CELLS = [
    ("12345678901234567.89", "12345678901234567.89"),
    ("99999999999999999999", "99999999999999999999"),
    ("12.50", "12.5"),
    ("21.00", "21"),
    ("true", "true"),
    ('"张三"', "张三"),
    ("[1, 2]", "[1,2]"),
    ('{"z":1,"a":2}', '{"a":2,"z":1}'),
    ('""', ""),
    ('"  Padded Text "', "  Padded Text "),
    ("null", None),
    ("1e3", "1000"),
    ("-1.50E+1", "-15"),
    ("12345678901234567890123456789012345678901234567e-5", "123456789012345678901234567890123456789012.34567"),
    ("1234567890123456789012345678901234567890123", "1234567890123456789012345678901234567890123"),
    ("-0.000000000000000000000000000000000000000000012300", "-0.0000000000000000000000000000000000000000000123"),
    ("5e-3", "0.005"),
    ("0e5", "0"),
    ("-0.0e1", "0"),
    ('"1e3"', "1e3"),
    ('[1e2, "x, 1e2, y", -2.50e0, {"b": 1e1, "a": 7}]', '[100,"x, 1e2, y",-2.5,{"a":7,"b":10}]'),
    ('"quote \\" 1e3, [1e3]"', 'quote " 1e3, [1e3]'),
    ("1e99999", "1e99999"),
]


def test_text_around_the_object_makes_a_record_malformed(spark):
    # Made-up records; only the first three are one JSON value.
    values = [' {"a": 1}\n', "[1]", "null", '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1}] x',
              '{"a": 1},1] x', "", None]
    rows = [(i, v) for i, v in enumerate(values)]
    parsed = E.parse_records(spark.createDataFrame(rows, "offset int, value string"))
    assert [r.malformed for r in parsed.orderBy("offset").collect()] == [
        None, "not_object", "not_object", *["not_json"] * 6, "null"]


def test_long_texts_are_searched_for_numbers(spark):
    text = '\\"e5 ' * 100_000
    rows = [(0, '{"a":"' + text + '","b":[' + "1.5," * 100_000 + "1e1]}")]
    parsed = E.parse_records(spark.createDataFrame(rows, "offset int, value string"))
    assert parsed.first().malformed is None


def test_only_json_strings_name_a_table(spark):
    # Texts that look like other kinds are strings all the same. All are made up for this test.
    strings = ["", "true", "1", "-a", "{}", "[1]", "orders"]
    others = ["true", "false", "1", "-2.50", "1e3", "9" * 40, '{"a":1}', "[1]", "null"]
    sent = [json.dumps(text) for text in strings] + others
    rows = [("t", 0, i, f'{{"table": {value}, "data": {{"id": 1}}}}') for i, value in enumerate(sent)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
    for texts in (False, True):
        got = E.parse_records(records, texts=texts).orderBy("offset").collect()
        assert [r.table_name for r in got] == strings + [None] * len(others)
