"""Audits of the change feed: what arrives, what is admitted, what is odd.

Every function takes parsed topic records (see
:func:`dimflow.operators.envelope.parse_records`) and counts each record
position once. Columns are projected to what each audit needs before
records are de-duplicated, so the de-duplicating shuffle carries little.
Counts use grouped aggregation, which Spark combines map-side, so a hot key
or table costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.config import BOOTSTRAP_COMPLETE, BOOTSTRAP_INSERT, BOOTSTRAP_START, DELETE, INSERT, UPDATE, SyncConfig
from dimflow.functions import json_values as J
from dimflow.functions.times import epoch_to_ntz, seconds_between
from dimflow.operators import envelope as E
from dimflow.operators.scans import carried, gaps, prior_max

HOUR = 3600


def _distinct(df: DataFrame, *columns: str | Column) -> DataFrame:
    cols = list(dict.fromkeys(["topic", "partition", "offset", *[c for c in columns if isinstance(c, str)]]))
    extra = [c for c in columns if not isinstance(c, str)]
    return E.distinct_records(df.select(*cols, *extra))


epoch_to_timestamp = epoch_to_ntz


def id_text(data: Column) -> Column:
    """Cell text of the row image's ``id`` (null when absent or JSON null)."""
    return J.cell_text(F.try_element_at(data, F.lit("id")))


# -- parse and admission --------------------------------------------------


def parse_report(parsed: DataFrame) -> DataFrame:
    """Per record: parsed, database, table_name, type, n_data."""
    return _distinct(parsed, "parsed", "database", "table_name", "type", "n_data").select(
        "partition", "offset", "parsed", "database", "table_name", "type", "n_data"
    )


def malformed(parsed: DataFrame) -> DataFrame:
    """Records whose value is not a JSON object, with the reason."""
    bad = parsed.where(F.col("malformed").isNotNull())
    return _distinct(bad, "value", "malformed").select(
        "partition", "offset", "value", F.col("malformed").alias("reason")
    )


def database_filter(parsed: DataFrame, config: SyncConfig) -> DataFrame:
    keep = parsed.where(F.col("parsed") & E.database_ok(config))
    return _distinct(keep, "database", "table_name").select("partition", "offset", "database", "table_name")


def marker_filter(parsed: DataFrame) -> DataFrame:
    keep = parsed.where(F.col("parsed") & E.not_marker())
    return _distinct(keep, "type").select("partition", "offset", "type")


def empty_filter(parsed: DataFrame) -> DataFrame:
    keep = parsed.where(F.col("parsed") & E.has_data())
    return _distinct(keep, "n_data").select("partition", "offset", "n_data")


def admitted_records(parsed: DataFrame, config: SyncConfig) -> DataFrame:
    """Admitted records, original columns plus database, table_name, type."""
    keep = E.admit(parsed, config)
    return _distinct(keep, "key", "value", "database", "table_name", "type").select(
        "key", "value", "topic", "partition", "offset", "database", "table_name", "type"
    )


def type_counts(parsed: DataFrame, config: SyncConfig) -> DataFrame:
    """Per change type as sent: records and how many pass admission."""
    recs = _distinct(parsed.where(F.col("parsed")), "type", E.admitted(config).alias("_admitted"))
    return recs.groupBy("type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_admitted"), 1)).alias("admitted"),
    )


def _admitted_distinct(parsed: DataFrame, config: SyncConfig, *columns) -> DataFrame:
    return _distinct(E.admit(parsed, config), *columns)


def change_counts(parsed: DataFrame, config: SyncConfig) -> DataFrame:
    """Hourly admitted events per database, table and type (source time)."""
    recs = _admitted_distinct(parsed, config, "database", "table_name", "type", "ts")
    hour = epoch_to_timestamp(F.floor(F.col("ts") / HOUR) * HOUR)
    return recs.groupBy("database", "table_name", "type", hour.alias("hour")).agg(F.count(F.lit(1)).alias("events"))


def ddl_events(parsed: DataFrame) -> DataFrame:
    """Schema-change statements: types starting with ``table-`` or ``database-``."""
    ddl = parsed.where(F.col("parsed") & (F.col("type").startswith("table-") | F.col("type").startswith("database-")))
    return _distinct(ddl, "database", "table_name", "type", "sql", "ts").select(
        "partition", "offset", "database", "table_name", "type", "sql", epoch_to_timestamp(F.col("ts")).alias("ts")
    )


def bootstrap_runs(parsed: DataFrame) -> DataFrame:
    """Snapshot replays per database and table: starts, completes, inserts
    and the broker time range of the inserts."""
    kinds = (BOOTSTRAP_START, BOOTSTRAP_COMPLETE, BOOTSTRAP_INSERT)
    recs = _distinct(parsed.where(F.col("parsed") & F.col("type").isin(*kinds)), "database", "table_name", "type",
                     "timestamp")
    is_insert = F.col("type") == BOOTSTRAP_INSERT
    return recs.groupBy("database", "table_name").agg(
        F.count(F.when(F.col("type") == BOOTSTRAP_START, 1)).alias("starts"),
        F.count(F.when(F.col("type") == BOOTSTRAP_COMPLETE, 1)).alias("completes"),
        F.count(F.when(is_insert, 1)).alias("inserts"),
        F.min(F.when(is_insert, F.col("timestamp"))).alias("first_insert"),
        F.max(F.when(is_insert, F.col("timestamp"))).alias("last_insert"),
    )


# -- arrival delay ----------------------------------------------------------


def lags(parsed: DataFrame, config: SyncConfig) -> DataFrame:
    """Admitted events with a table and a numeric source time, with
    ``lag``: broker time minus source time, in seconds."""
    recs = _admitted_distinct(parsed, config, "table_name", "ts", "timestamp").where(
        F.col("table_name").isNotNull() & F.col("ts").isNotNull()
    )
    return recs.withColumn("lag", seconds_between(F.col("timestamp"), F.col("ts")))


def arrival_lag(parsed: DataFrame, config: SyncConfig) -> DataFrame:
    return lags(parsed, config).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("mean_lag"),
        F.count(F.when(F.col("lag") > HOUR, 1)).alias("over_1h"),
    )


def lag_quantiles(parsed: DataFrame, config: SyncConfig, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the lag per table. Rank error is at
    most 1/accuracy of the table's events; each value is an observed lag."""
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lags(parsed, config).groupBy("table_name").agg(q.alias("_q")).select(
        "table_name", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


# -- keys -------------------------------------------------------------------


def keyed_changes(parsed: DataFrame, config: SyncConfig, include_rules: bool = True) -> DataFrame:
    """Admitted events of the business database with a non-null ``id``:
    partition, offset, table_name, row_key (cell text of id), ts, timestamp."""
    recs = E.admit(parsed, config).where(F.col("database") == config.business_db)
    if not include_rules:
        recs = recs.where(~F.col("table_name").eqNullSafe(F.lit(config.rule_table)))
    keyed = recs.select("topic", "partition", "offset", "table_name", id_text(F.col("data")).alias("row_key"), "ts",
                        "timestamp")
    return E.distinct_records(keyed.where(F.col("row_key").isNotNull()))


def distinct_keys(parsed: DataFrame, config: SyncConfig, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct changed rows per table (HyperLogLog++)."""
    return keyed_changes(parsed, config).where(F.col("table_name").isNotNull()).groupBy("table_name").agg(
        F.approx_count_distinct("row_key", rsd).cast("double").alias("approx_keys")
    )


def _key_counts(parsed: DataFrame, config: SyncConfig) -> DataFrame:
    return keyed_changes(parsed, config, include_rules=False).groupBy("table_name", "row_key").agg(
        F.count(F.lit(1)).alias("events")
    )


def hot_keys_topk(parsed: DataFrame, config: SyncConfig, k: int = 10) -> DataFrame:
    """The ``k`` most changed source rows with their share of keyed changes."""
    counts = _key_counts(parsed, config)
    total = counts.agg(F.sum("events")).first()[0] or 0
    top = counts.orderBy(F.desc("events"), F.asc("table_name"), F.asc("row_key")).limit(k)
    # The ten rows are numbered in one small window.
    order = Window.orderBy(F.desc("events"), F.asc("table_name"), F.asc("row_key"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "table_name", "row_key",
        F.col("events").cast("long").alias("events"), (F.col("events") / F.lit(float(total))).alias("share"),
    )


def heavy_hitters(parsed: DataFrame, config: SyncConfig, fraction: float = 0.01) -> DataFrame:
    """Source rows with at least ``fraction`` of all keyed changes.

    Counts are exact: per-key counting combines map-side, so the shuffle is
    one partial count per key and task.
    """
    counts = _key_counts(parsed, config)
    total = counts.agg(F.sum("events")).first()[0] or 0
    return counts.where(F.col("events") >= F.lit(total * fraction)).select(
        "table_name", "row_key", F.col("events").cast("double").alias("approx_events")
    )


def key_changes(parsed: DataFrame, config: SyncConfig) -> DataFrame:
    """Updates whose old image holds a different ``id`` than the new one."""
    ups = E.admit(parsed, config).where(F.col("type") == UPDATE)
    old_key = id_text(F.col("old"))
    recs = ups.select("topic", "partition", "offset", "table_name", old_key.alias("old_key"),
                      id_text(F.col("data")).alias("new_key"))
    recs = E.distinct_records(recs.where(F.col("old_key").isNotNull()))
    changed = F.col("new_key").isNull() | (F.col("old_key") != F.col("new_key"))
    return recs.where(changed).select("partition", "offset", "table_name", "old_key", "new_key")


def null_updates(parsed: DataFrame, config: SyncConfig) -> DataFrame:
    """Columns an update sets to null while the old image had a value."""
    ups = E.admit(parsed, config).where((F.col("type") == UPDATE) & F.col("old").isNotNull())
    nulls = F.map_filter(F.col("data"), lambda k, v: J.is_json_null(v))
    rows = ups.select(
        "topic", "partition", "offset", "table_name", id_text(F.col("data")).alias("row_key"), "old",
        F.explode(F.map_keys(nulls)).alias("column_name"),
    )
    old_value = J.cell_text(F.try_element_at(F.col("old"), F.col("column_name")))
    rows = rows.select("topic", "partition", "offset", "table_name", "row_key", "column_name",
                       old_value.alias("old_value")).where(F.col("old_value").isNotNull())
    return rows.dropDuplicates(["topic", "partition", "offset", "column_name"]).select(
        "partition", "offset", "table_name", "row_key", "column_name", "old_value"
    )


# -- delivery ---------------------------------------------------------------


def redelivery(records: DataFrame) -> DataFrame:
    """Records whose key and value were delivered before at an earlier position.

    Groups are formed on the key and a SHA-256 digest of the value, so the
    shuffles carry 32 bytes per record instead of the message text.
    """
    recs = E.distinct_records(
        records.where(F.col("value").isNotNull()).select(
            "topic", "partition", "offset", "key", F.sha2(F.col("value"), 256).alias("_digest")
        )
    )
    pos = F.struct(F.col("partition").alias("p"), F.col("offset").alias("o"))
    first = recs.groupBy("key", "_digest").agg(F.min(pos).alias("_first"))
    joined = recs.join(
        first, recs["key"].eqNullSafe(first["key"]) & (recs["_digest"] == first["_digest"]), "inner"
    )
    copies = joined.where((F.col("partition") != F.col("_first.p")) | (F.col("offset") != F.col("_first.o")))
    return copies.select(
        "partition", "offset", F.col("_first.p").alias("first_partition"), F.col("_first.o").alias("first_offset")
    )


def late_events(parsed: DataFrame, config: SyncConfig) -> DataFrame:
    """Events older (by source time) than an earlier-arrived event of the same row."""
    keyed = keyed_changes(parsed, config).where(F.col("ts").isNotNull())
    scanned = prior_max(keyed, ["table_name", "row_key"], "ts")
    late = scanned.where(F.col("ts") < F.col("prior_max"))
    return late.select(
        "partition", "offset", "table_name", "row_key",
        epoch_to_timestamp(F.col("ts")).alias("ts"), epoch_to_timestamp(F.col("prior_max")).alias("prior_max"),
        (F.col("prior_max") - F.col("ts")).cast("long").alias("behind_seconds"),
    )


def type_anomalies(parsed: DataFrame, config: SyncConfig) -> DataFrame:
    """Events whose type contradicts what happened to their row before.

    An insert makes a row present, a delete absent; before either it is unseen.
    Repeated deliveries and rule changes are left out.
    """
    rows = E.admit(parsed, config).where(F.col("table_name") != config.rule_table)
    events = E.first_deliveries(
        rows, ["partition", "offset", "database", "table_name", id_text(F.col("data")).alias("row_key"), "type"],
    ).where(F.col("row_key") != "")
    state = F.when(F.col("type").isin(INSERT, BOOTSTRAP_INSERT), "present").when(F.col("type") == DELETE, "absent")
    before = carried(events.withColumn("state", state), ["database", "table_name", "row_key"], ["partition", "offset"], ["state"])
    found = F.coalesce("state", F.lit("unseen"))
    odd = ((F.col("type") == INSERT) & (found == "present")) | (F.col("type").isin(UPDATE, DELETE) & (found != "present"))
    return before.where(odd).select("partition", "offset", "database", "table_name", "row_key", "type",
                                    F.concat_ws("_", "type", found).alias("anomaly"))


def schema_drift(parsed: DataFrame, config: SyncConfig) -> DataFrame:
    """Columns seen per table: events carrying them, null count, first arrival."""
    recs = E.admit(parsed, config).where(F.col("table_name").isNotNull())
    cols = E.distinct_records(recs.select("topic", "partition", "offset", "table_name", "timestamp", "data")).select(
        "table_name", "timestamp", F.explode("data").alias("column_name", "_v")
    )
    return cols.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(J.is_json_null(F.col("_v")), 1)).alias("null_events"),
        F.min("timestamp").alias("first_seen"),
    )


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, next offset, time range."""
    positions = records.groupBy("topic", "partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    return positions.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    positions = records.select("topic", "partition", "offset").distinct()
    return gaps(positions, ["topic", "partition"]).select("topic", "partition", "gap_start", "gap_end", "missing")
