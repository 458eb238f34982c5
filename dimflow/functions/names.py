"""Name and list helpers for rules and result columns."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.config import SINK_NAME_PATTERN


def clean_list(text: Column) -> Column:
    """Comma list to array: split, trim white space around items, drop empty items.

    A null list stays null; a list with no item left is an empty array.
    """
    items = F.split(text, ",")
    trimmed = F.transform(items, lambda item: F.regexp_replace(item, r"^\s+|\s+$", ""))
    return F.when(text.isNotNull(), F.filter(trimmed, lambda item: F.length(item) > 0))


def join_list(items: Column) -> Column:
    """Array of items to the canonical comma-joined text (null stays null)."""
    return F.array_join(items, ",")


def is_plain_identifier(name: Column) -> Column:
    """Letters, digits and underscores, starting with a letter or underscore."""
    return name.rlike(SINK_NAME_PATTERN)


def snake_to_camel(name: str) -> str:
    """``customer_name`` to ``customerName``: every underscore goes and the
    letter after it is upper-cased; other characters are unchanged."""
    return re.sub(r"_+(.?)", lambda m: m.group(1).upper(), name)


def columns_to_camel(df: DataFrame, enabled: bool = False) -> DataFrame:
    """Rename result columns from lower_snake_case to lowerCamelCase when enabled.

    Values, types and rows never change; with the flag off this is the identity.
    """
    if not enabled:
        return df
    return df.toDF(*[snake_to_camel(name) for name in df.columns])
