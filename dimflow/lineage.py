"""Cut lineage of reused intermediate results.

The rule log and the committed state are read by several branches of one sync
plan. Computing them once and keeping the result in the shared checkpoint folder
keeps the main plan short, and a lost executor does not force them to be
recomputed from the whole feed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from dimflow.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and checkpoint it into ``spark.checkpoint.dir``.

    Spark knows the size of the result, so joins with it are broadcast or
    shuffled by the session's own threshold.
    """
    checkpoint_root(df.sparkSession)
    df = df.select("*")  # planned anew, so that the plan reads what is kept
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
