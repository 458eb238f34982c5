"""Parse topic records into change-event envelopes and admit them.

A topic record is ``(key, value, topic, partition, offset, timestamp)``; the
value is JSON text from the capture tool. The envelope fields the sync reads
are ``database``, ``table``, ``type`` and ``data`` (the row image); audits also
read ``ts``, ``old`` and ``sql``.

The JSON is parsed exactly once per record. The parsed fields come out of a
generator (``inline``), which the optimizer does not push predicates through,
so later filters reuse the parsed columns instead of parsing again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.config import BOOTSTRAP_COMPLETE, BOOTSTRAP_START, SyncConfig
from dimflow.functions import json_values as J

RECORD_KEY = ["topic", "partition", "offset"]
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

# Why a record is not a change event.
MALFORMED_NULL = "null"
MALFORMED_NOT_JSON = "not_json"
MALFORMED_NOT_OBJECT = "not_object"

# Text that starts an object once leading JSON white space is skipped.
_OBJECT_START = r"^[ \t\r\n]*\{"


def parse_records(records: DataFrame, audit_fields: bool = True, texts: bool = False) -> DataFrame:
    """Add the parsed envelope to each topic record.

    Added columns: ``parsed`` (value is a JSON object), ``malformed`` (null,
    ``null``, ``not_json`` or ``not_object``), ``database``, ``table_name`` and
    ``type`` (only when sent as JSON strings), ``ts`` (numeric source time in
    epoch seconds), ``data`` and ``old`` (row images as
    ``map<string, variant>``; a string holding an object is decoded),
    ``n_data`` (keys of ``data``) and ``sql``. Without ``audit_fields``,
    ``ts``, ``sql`` and ``old`` are null and cost nothing; the sync does not
    read them. With ``texts``, ``data`` holds texts (null for JSON null) instead of
    variants, each of which would repeat the names of all columns.
    """
    value = F.col("value")
    records.sparkSession.conf.set(J.REPEATED_KEYS, "true")
    # Parse once into a column of its own; members are then read from it, without
    # a copy of the whole object in between.
    array = F.col("_array")
    is_json = J.is_one_value(array, value)
    audited = ["sql"] if audit_fields else []
    members = records.select("*", J.marked(value).alias("_array")).select(
        *[F.col(c) for c in records.columns],
        "_array",
        (is_json & (value.startswith("{") | value.rlike(_OBJECT_START))).alias("_is_object"),
        (~is_json).alias("_not_json"),
        *[J.marked_field(array, name, "string").alias(f"_m_{name}") for name in ("database", "table", "type", *audited)],
    )
    is_object = F.col("_is_object")

    def when_object(column: Column) -> Column:
        return F.when(is_object, column)

    def string_member(name: str) -> Column:
        return when_object(J.marked_string(array, name, F.col(f"_m_{name}")))

    def audit_field(column: Column, type_: str) -> Column:
        return when_object(column) if audit_fields else F.lit(None).cast(type_)

    fields = members.select(
        *[F.col(c) for c in records.columns],
        is_object.alias("parsed"),
        F.when(value.isNull(), F.lit(MALFORMED_NULL))
        .when(F.col("_not_json"), F.lit(MALFORMED_NOT_JSON))
        .when(~is_object, F.lit(MALFORMED_NOT_OBJECT))
        .alias("malformed"),
        string_member("database").alias("database"),
        string_member("table").alias("table_name"),
        string_member("type").alias("type"),
        audit_field(J.number(J.marked_field(array, "ts")), "double").alias("ts"),
        (string_member("sql") if audit_fields else F.lit(None).cast("string")).alias("sql"),
        when_object(J.marked_object(array, "data", J.TEXT_MAP if texts else J.OBJECT_MAP)).alias("data"),
        audit_field(J.marked_field(array, "old", J.OBJECT_MAP), J.OBJECT_MAP).alias("old"),
    )
    # The generator only passes on what is computed before it: Spark compiles generators
    # of plain columns, but interprets those that contain functions over arrays.
    envelope = F.struct(*fields.columns[len(records.columns):])
    parsed = fields.select(*[F.col(c) for c in records.columns], F.inline(F.array(envelope)))
    return parsed.withColumn("n_data", F.size(F.col("data")).cast("int")).withColumn(
        "n_data", F.when(F.col("data").isNotNull(), F.col("n_data"))
    )


_PLAIN_NAME = re.compile(r"^[A-Za-z0-9_]+$")


def may_name_table(names: Iterable[str]) -> Column:
    """A cheap test on raw value text that every record whose ``table`` is
    one of ``names`` passes.

    The JSON text of such a record holds the quoted name, unless the writer
    escaped a character of it, which for letters, digits and underscores is
    only possible with a ``\\u`` escape; records with one pass too. Running
    this before the parse skips parsing records of other tables. Returns a
    true literal (no filtering) when a name has other characters.
    """
    names = sorted(set(names))
    if not names:
        return F.lit(False)
    if not all(_PLAIN_NAME.match(n) for n in names):
        return F.lit(True)
    value = F.col("value")
    # A name is usually found near the start of the text; escapes take a look at all of it.
    tests = [value.contains(f'"{name}"') for name in names] + [value.contains("\\u")]
    return reduce(Column.__or__, tests)


def database_ok(config: SyncConfig) -> Column:
    """Database is exactly the business or the configuration database; a
    missing database is not."""
    return F.coalesce(F.col("database").isin(*config.admitted_databases), F.lit(False))


def not_marker() -> Column:
    """Type is not a snapshot start or complete marker; a missing type passes."""
    type_ = F.col("type")
    return ~type_.eqNullSafe(BOOTSTRAP_START) & ~type_.eqNullSafe(BOOTSTRAP_COMPLETE)


def has_data() -> Column:
    """The row image is an object with at least one key (null values count)."""
    return F.coalesce(F.col("n_data") > 0, F.lit(False))


def admitted(config: SyncConfig) -> Column:
    """All admission checks together, on parsed records."""
    return F.col("parsed") & database_ok(config) & not_marker() & has_data()


def admit(parsed: DataFrame, config: SyncConfig) -> DataFrame:
    """Keep well-formed change events of the admitted databases, without
    markers or empty row images."""
    return parsed.where(admitted(config))


def admission_reason(config: SyncConfig) -> Column:
    """The first admission check a parsed record fails, or null if admitted."""
    return (
        F.when(~F.col("parsed"), F.lit("malformed"))
        .when(~database_ok(config), F.lit("database"))
        .when(~not_marker(), F.lit("marker"))
        .when(~has_data(), F.lit("empty_data"))
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record position. Copies at the same position are equal in
    every column, so any one of them stands for all.

    Project to the needed columns before calling this, so the shuffle carries
    only those.
    """
    return df.dropDuplicates(RECORD_KEY)


def message_id() -> Column:
    """The same for all deliveries of a message: a digest of key and value."""
    key = F.coalesce(F.concat(F.length("key").cast("string"), F.lit(":"), F.col("key")), F.lit("-"))
    return F.sha2(F.concat(key, F.lit("\n"), F.col("value")), 256)


def first_deliveries(events: DataFrame, columns: Iterable[str | Column]) -> DataFrame:
    """``columns`` of the first record, by partition and offset, of each message.

    Copies that a producer delivered again have equal keys and values, so
    records of the same position count once too.
    """
    position = F.struct("partition", "offset", "topic")
    first = events.groupBy(message_id().alias("message")).agg(F.min_by(F.struct(*columns), position).alias("event"))
    return first.select("event.*")


def image_text(name: str) -> Column:
    """Cell text of one column of the row image; null if it is absent."""
    return J.cell_text(F.try_element_at(F.col("data"), F.lit(name)))


def image_time(name: str) -> Column:
    """A column of the row image as a time; null if it isn't ``yyyy-MM-dd HH:mm:ss``."""
    text = image_text(name)
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), text.try_cast("timestamp_ntz"))
