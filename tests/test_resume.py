"""Stopping and resuming the streaming sync, also across processes."""

import os
import subprocess
import sys

import model
from conftest import data_folder
from dimflow.queries import resume

# Applies made-up batches first..last to the store in a process of its own.
PROCESS = """
import sys
sys.path[:0] = sys.argv[1].split(":")
import test_lifecycle as life
from dimflow.session import build_session
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": sys.argv[2] + "/checkpoints"})
store = life.DimensionStore(spark, sys.argv[2] + "/store")
for i in range(int(sys.argv[3]), int(sys.argv[4])):
    life.apply_batch(store, life.records(spark, i), i, config=life.SHOP)
assert life.table_state(store) == life.EXPECTED[int(sys.argv[4]) - 1], life.table_state(store)
"""


def test_stream_resume_equals_two_batches_of_the_model(spark):
    folder = data_folder("sf0.001")
    got = sorted(tuple(r) for r in resume.dim_stream_resume(spark, folder).collect())
    records = spark.read.parquet(f"{folder}/cdc_log.parquet").collect()
    cuts = {(r.topic, r.partition): r.offset for r in spark.read.parquet(f"{folder}/start_offsets.parquet").collect()}
    first = [(r.partition, r.offset, r.value) for r in records
             if (r.topic, r.partition) in cuts and r.offset < cuts[(r.topic, r.partition)]]
    rest = [(r.partition, r.offset, r.value) for r in records
            if (r.topic, r.partition) not in cuts or r.offset >= cuts[(r.topic, r.partition)]]
    m = model.Model()
    m.seed([r.asDict() for r in spark.read.parquet(f"{folder}/table_process_dim.parquet").collect()])
    m.run_batch(first)
    m.run_batch(rest)
    assert got == m.cells()
