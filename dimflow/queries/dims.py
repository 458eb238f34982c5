"""Queries that route the feed into dimension tables and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.config import DELETE, SyncConfig
from dimflow.functions import json_values as J
from dimflow.functions.times import epoch_to_ntz, ntz_to_epoch_micros
from dimflow.lineage import materialize
from dimflow.operators import history as H
from dimflow.operators import routing as R
from dimflow.operators.fold import CELL_COLUMNS, delete_rows, fold
from dimflow.operators.profiles import customer_profiles
from dimflow.operators.rules import RuleLog, seed_rule_events
from dimflow.plans.jobs import apply_batch
from dimflow.plans.sync import SyncPlan
from dimflow.queries.common import Feed, distinct_routed
from dimflow.session import new_work_dir
from dimflow.sinks.store import DimensionStore
from dimflow.sources import tables as T


# -- routing steps ------------------------------------------------------------


def dim_route(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted data events joined to the rule of their table."""
    return distinct_routed(Feed(spark, folder).plan).select("partition", "offset", "source_table", "sink_table", "family")


def dim_row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each routed event's row key, as text, from the column its rule names."""
    return distinct_routed(Feed(spark, folder).plan).select("partition", "offset", "sink_table", "row_key")


def dim_project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Image columns each routed event keeps under its rule, and how many it drops."""
    routed = distinct_routed(Feed(spark, folder).plan)
    keys = F.map_keys(F.col("data"))
    kept = F.array_sort(F.filter(keys, lambda k: F.array_contains(F.col("columns"), k)))
    dropped = F.size(F.filter(keys, lambda k: ~F.array_contains(F.col("columns"), k)))
    return routed.select("partition", "offset", F.array_join(kept, ",").alias("kept_columns"),
                         dropped.cast("int").alias("n_dropped"))


def dim_classify_op(spark: SparkSession, folder: str) -> DataFrame:
    """Each routed event as a row delete or a cell upsert."""
    return distinct_routed(Feed(spark, folder).plan).select("partition", "offset", "type", "action")


def routed_cells(plan: SyncPlan, project: bool = True) -> DataFrame:
    """Cells of every routed upsert with a row key, whether or not its sink exists."""
    upserts = plan.routed.where((F.col("action") != DELETE) & F.col("row_key").isNotNull())
    cells = R.explode_cells(upserts, project=project)
    return cells.dropDuplicates(["batch", "topic", "partition", "offset", "qualifier"])


def dim_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Routed upserts unpivoted into text cells, null values skipped."""
    return routed_cells(Feed(spark, folder).plan).select(
        "partition", "offset", "sink_table", "row_key", "family", "qualifier", "value"
    )


def dim_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Last non-null value per cell over all routed upserts (deletes and drops not applied)."""
    upserts = Feed(spark, folder).plan.mutations.where((F.col("action") != DELETE) & F.col("row_key").isNotNull())
    # Copies of a record write equal values at the same position, so they needn't be removed first.
    return fold(R.mutation_rows(upserts))


def dim_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cells left after removing every row a routed delete names."""
    feed = Feed(spark, folder)
    deletes = feed.plan.routed.where((F.col("action") == DELETE) & F.col("row_key").isNotNull())
    stored = feed.table(T.DIM_STORE).select(*CELL_COLUMNS)
    return delete_rows(stored, deletes.select("sink_table", "row_key"))


def dim_route_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Routed events that cannot be written: no row key, or the sink table is gone."""
    rejects = distinct_routed(Feed(spark, folder).plan).where(~F.col("written"))
    path = f"{new_work_dir(spark, 'route-rejects')}/quarantine"
    rejects.select("topic", "partition", "offset", "source_table", "sink_table", "reason").write.parquet(path)
    return spark.read.parquet(path).drop("topic")


# -- the sync -------------------------------------------------------------------


def sync_into_new_store(feed: Feed, count_received: bool = False):
    """Run the whole feed as one batch into a fresh store; returns (store, report)."""
    store = DimensionStore(feed.spark, new_work_dir(feed.spark, "dims"))
    report = apply_batch(store, feed.records, 0, seed_rules=feed.rule_rows, count_received=count_received,
                         config=feed.config)
    return store, report


def dim_sync_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the whole feed as one batch after the stored rules; every cell of the existing sink tables."""
    store, _ = sync_into_new_store(Feed(spark, folder))
    return store.cells()


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's current value per label after the sync, with the customer's attributes."""
    store, _ = sync_into_new_store(Feed(spark, folder))
    wanted = ["dim_customer_label", "dim_customer_info"]
    return customer_profiles(store.cells([name for name in wanted if store.exists(name)]))


def dim_sync_unprojected(spark: SparkSession, folder: str) -> DataFrame:
    """The sync writing every column of each row image, not only the listed ones."""
    return Feed(spark, folder, project_columns=False).plan.cells()


def dim_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """What each sink table received from one routed stream: upserts, deletes, cells, rejects."""
    _, report = sync_into_new_store(Feed(spark, folder), count_received=True)
    return report.received


def table_stats(store: DimensionStore) -> DataFrame:
    """Rows, cells and distinct qualifiers of every table in the store."""
    names = store.spark.createDataFrame([(n,) for n in store.tables()], "sink_table string")
    stats = store.cells().groupBy("sink_table").agg(
        F.countDistinct("row_key").alias("n_rows"),
        F.count(F.lit(1)).alias("n_cells"),
        F.countDistinct("qualifier").cast("int").alias("n_qualifiers"),
    )
    return names.join(stats, "sink_table", "left").select(
        "sink_table",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"),
        F.coalesce(F.col("n_qualifiers"), F.lit(0)).cast("int").alias("n_qualifiers"),
    )


def dim_table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every existing sink table after the sync, empty ones included."""
    store, _ = sync_into_new_store(Feed(spark, folder))
    return table_stats(store)


def _rule_columns(plan: SyncPlan, sink: str) -> list[str]:
    rows = plan.rule_log.latest().where(F.col("sink_table") == sink).select("columns").collect()
    return list(rows[0].columns) if rows else []


def wide_view(cells: DataFrame, sink: str, columns: list[str]) -> DataFrame:
    """One row per row key of ``sink`` with a text column per listed column."""
    mine = cells.where(F.col("sink_table") == sink)
    return mine.groupBy("row_key").pivot("qualifier", columns).agg(F.first("value")).select("row_key", *columns)


def dim_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension pivoted to one wide row per customer."""
    plan = Feed(spark, folder).plan
    sink = "dim_customer_info"
    return wide_view(plan.cells(), sink, _rule_columns(plan, sink))


def _exact_decimal(text, precision: int, scale: int):
    pattern = rf"^[+-]?\d{{1,{precision - scale}}}(\.\d{{1,{scale}}})?$"
    return F.when(text.rlike(pattern), text.try_cast(f"decimal({precision},{scale})"))


def dim_typed_view(spark: SparkSession, folder: str) -> DataFrame:
    """The customer label dimension with typed columns; bad text becomes null."""
    plan = Feed(spark, folder).plan
    cols = ["id", "customer_id", "label_code", "label_value", "weight", "update_time"]
    wide = wide_view(plan.cells(), "dim_customer_label", cols)
    whole = r"^[+-]?\d+$"
    return wide.select(
        "row_key",
        F.when(F.col("id").rlike(whole), F.col("id").try_cast("bigint")).alias("id"),
        F.when(F.col("customer_id").rlike(whole), F.col("customer_id").try_cast("bigint")).alias("customer_id"),
        "label_code",
        "label_value",
        _exact_decimal(F.col("weight"), 10, 4).alias("weight"),
        F.try_to_timestamp(F.col("update_time"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias(
            "update_time"
        ),
    )


def dim_as_of_offset(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension tables as they stood just before a cut position in every partition."""
    feed = Feed(spark, folder)
    cuts = feed.table(T.START_OFFSETS).select("topic", "partition", F.col("offset").alias("_cut"))
    before = feed.records.join(cuts.dropDuplicates(["topic", "partition"]), ["topic", "partition"]).where(
        F.col("offset") < F.col("_cut")
    ).drop("_cut")
    return SyncPlan(before, seed_rules=feed.rule_rows, config=feed.config).cells()


def dim_deleted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by delete events that are still absent at the end."""
    plan = Feed(spark, folder).plan
    deletes = distinct_routed(plan).where(F.col("written") & (F.col("action") == DELETE))
    pos = F.struct(F.col("partition").alias("p"), F.col("offset").alias("o"))
    per_row = deletes.groupBy("sink_table", "row_key").agg(F.count(F.lit(1)).alias("n_deletes"), F.max(pos).alias("_last"))
    alive = plan.cells().select("sink_table", "row_key").distinct()
    gone = per_row.join(alive, ["sink_table", "row_key"], "left_anti")
    return gone.select("sink_table", "row_key", "n_deletes", F.col("_last.p").alias("last_partition"),
                       F.col("_last.o").alias("last_offset"))


def store_with_stored_cells(feed: Feed) -> DimensionStore:
    """A new store in the state before the feed, committed as batch 0: the valid
    stored rules are in force, and their sink tables exist with the stored cells."""
    store = DimensionStore(feed.spark, new_work_dir(feed.spark, "merge"))
    rules = RuleLog(seed_rule_events(feed.rule_rows)).latest()
    for row in rules.select("sink_table", "families").collect():
        store.create(row.sink_table, list(row.families))
    stored = feed.table(T.DIM_STORE).join(rules.select("sink_table"), "sink_table", "left_semi")
    store.write_batch(0, stored.select(*CELL_COLUMNS, F.lit(False).alias("deleted")))
    store.save_state(0, rules, rules.select("sink_table").distinct())
    return store


def merge_into_store(spark: SparkSession, folder: str) -> DimensionStore:
    """A store seeded with the stored cells of the ruled sink tables, then the feed as one batch."""
    return merged_store(Feed(spark, folder))


def merged_store(feed: Feed) -> DimensionStore:
    store = store_with_stored_cells(feed)
    apply_batch(store, feed.records, 1, only_changes=True, config=feed.config)
    return store


def dim_merge_into_store(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the stored dimension cells as one batch; the whole state afterwards."""
    return merge_into_store(spark, folder).cells()


def dim_stale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose key no source snapshot row has."""
    feed = Feed(spark, folder)
    state = merged_store(feed).cells()
    sources = []
    for rule in feed.rule_rows.select("source_table", "sink_table").collect():
        if rule.source_table in feed.config.snapshot_tables:
            ids = feed.table(rule.source_table).select(F.col("id").cast("string").alias("row_key"))
            sources.append(ids.withColumn("sink_table", F.lit(rule.sink_table)))
    known = sources[0]
    for s in sources[1:]:
        known = known.unionByName(s)
    sinks = [r.sink_table for r in feed.rule_rows.where(F.col("source_table").isin(*feed.config.snapshot_tables))
             .select("sink_table").collect()]
    mine = state.where(F.col("sink_table").isin(*sinks))
    stale = mine.join(known.distinct(), ["sink_table", "row_key"], "left_anti")
    return stale.groupBy("sink_table", "row_key").agg(F.count(F.lit(1)).alias("n_cells"))


def replay_batches(records: DataFrame, rule_rows: DataFrame, config: SyncConfig, window_seconds: int = 3600) -> SyncPlan:
    """The feed cut into time buckets of broker time, applied bucket after bucket."""
    start = records.agg(F.min(ntz_to_epoch_micros(F.col("timestamp")))).first()[0]
    since = ntz_to_epoch_micros(F.col("timestamp")) - F.lit(start)
    bucketed = records.withColumn("batch", F.floor(since / F.lit(window_seconds * 1_000_000)).cast("long"))
    return SyncPlan(bucketed, seed_rules=rule_rows, seed_batch=0, config=config)


def dim_replay_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The feed replayed as hourly micro-batches, rules and tables carried over; final cells."""
    feed = Feed(spark, folder)
    return replay_batches(feed.records, feed.rule_rows, feed.config).cells()


def dim_mutation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly written upserts, deletes and cells per sink table."""
    plan = Feed(spark, folder).plan
    written = distinct_routed(plan).where(F.col("written"))
    hour = epoch_to_ntz(F.floor(ntz_to_epoch_micros(F.col("timestamp")) / F.lit(3_600_000_000)) * 3600)
    cells = R.explode_cells(written.where(F.col("action") != DELETE)).groupBy(
        "sink_table", hour.alias("hour")).agg(F.count(F.lit(1)).alias("cells"))
    counts = written.groupBy("sink_table", hour.alias("hour")).agg(
        F.count(F.when(F.col("action") != DELETE, 1)).alias("upserts"),
        F.count(F.when(F.col("action") == DELETE, 1)).alias("deletes"),
    )
    return counts.join(cells, ["sink_table", "hour"], "left").select(
        "sink_table", "hour", "upserts", "deletes", F.coalesce(F.col("cells"), F.lit(0)).alias("cells")
    )


def dim_row_key_forms(spark: SparkSession, folder: str) -> DataFrame:
    """How row keys arrive per source table: as numbers, as text, or otherwise."""
    routed = distinct_routed(Feed(spark, folder).plan).where(F.col("row_key").isNotNull())
    raw = F.try_element_at(F.col("data"), F.col("sink_row_key"))
    form = F.when(J.is_number(raw), F.lit("number")).when(J.kind(raw) == "STRING", F.lit("text")).otherwise(F.lit("other"))
    forms = routed.select("source_table", "row_key", form.alias("form"))
    per_key = forms.groupBy("source_table", "row_key").agg(
        F.max(F.when(F.col("form") == "number", 1).otherwise(0)).alias("_n"),
        F.max(F.when(F.col("form") == "text", 1).otherwise(0)).alias("_t"),
    )
    both = per_key.groupBy("source_table").agg(F.count(F.when((F.col("_n") == 1) & (F.col("_t") == 1), 1)).alias(
        "keys_both"))
    counts = forms.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("form") == "number", 1)).alias("as_number"),
        F.count(F.when(F.col("form") == "text", 1)).alias("as_text"),
        F.count(F.when(F.col("form") == "other", 1)).alias("other"),
    )
    return counts.join(both, "source_table", "left").select(
        "source_table", "events", "as_number", "as_text", "other", F.coalesce("keys_both", F.lit(0)).alias("keys_both")
    )


def cdc_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every record the sync does not apply, with the first reason; also kept in the quarantine table."""
    store, _ = sync_into_new_store(Feed(spark, folder))
    return store.quarantined().select("partition", "offset", "reason")


def _written_once(spark: SparkSession, folder: str) -> DataFrame:
    """Written events with their cells, one per position. Histories read them several times."""
    written = Feed(spark, folder).plan.mutations.where(F.col("written"))
    return materialize(written.dropDuplicates(["batch", "topic", "partition", "offset"]))


def dim_cell_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of every dimension cell with the position that made it and the value it replaced."""
    return H.cell_history(_written_once(spark, folder)).select(
        "sink_table", "row_key", "family", "qualifier", "partition", "offset", "value", "previous"
    )


def dim_row_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Slowly changing history of each dimension row: one version per change of its cells."""
    written = _written_once(spark, folder)
    return H.row_versions(written, H.cell_history(written))


def cdc_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records the sync quarantined, counted per reason and source table (null when unknown)."""
    feed = Feed(spark, folder)
    store, _ = sync_into_new_store(feed)
    tables = feed.parsed.select("topic", "partition", "offset", "table_name").dropDuplicates(
        ["topic", "partition", "offset"])
    rejected = store.quarantined().join(tables, ["topic", "partition", "offset"], "left")
    return rejected.groupBy("reason", "table_name").agg(F.count(F.lit(1)).alias("records"))
