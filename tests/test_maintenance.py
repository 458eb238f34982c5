"""Compaction of a replayed feed."""
from dimflow.session import new_work_dir
from dimflow.sinks.store import DimensionStore


def test_a_large_batch_is_written_by_several_tasks(spark):
    store = DimensionStore(spark, new_work_dir(spark, "large"))
    store.create("t", ["f"])
    cells = spark.range(0, 40_000, 1, 4).selectExpr(
        "'t' AS sink_table", "sha2(string(id), 256) AS row_key", "'f' AS family", "'q' AS qualifier", "'v' AS value", "false AS deleted", "5L AS batch")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "200KB")
    try:
        store.write_history(cells)
    finally:
        spark.conf.unset(size)
    assert store.batches("t") == [5]
    assert store.cells().count() == 40_000
    assert len(spark.table(store.qualified("t")).inputFiles()) > 1
