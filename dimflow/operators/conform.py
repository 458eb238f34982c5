"""Bind result columns to a declared record type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Select the declared fields by exact name and cast them to their types.

    Columns the type does not declare are dropped; declared fields missing
    from ``df`` are null. Nulls stay null.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)
