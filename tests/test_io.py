"""Snapshot replay, keyed publishing and schema binding."""

import json

from conftest import data_folder
from dimflow.functions.names import snake_to_camel
from dimflow.queries.feed import cdc_admit
from dimflow.sources import tables as T


def log_in_several_files(spark, folder):
    """A copy of the smallest feed whose topic log is a folder of files; returns its records."""
    records = T.read_topic_log(spark, data_folder("sf0.001"))
    records.repartition(3).write.parquet(T.table_path(folder, T.TOPIC_LOG))
    return records


def test_camel_case_names():
    assert snake_to_camel("customer_name") == "customerName"
    assert snake_to_camel("id") == "id"
    assert snake_to_camel("register_time") == "registerTime"
    assert snake_to_camel("a__b_") == "aB"
