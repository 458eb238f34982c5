"""Queries over the change feed itself: parsing, admission and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators import audit as A
from dimflow.queries.common import Feed, parsed_feed
from dimflow.sources import tables as T
from dimflow.sources.topic import from_offsets


def cdc_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope fields of every record: parsed flag, database, table, type, row-image size."""
    return A.parse_report(Feed(spark, folder).parsed)


def cdc_drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Records set aside because their value is not a JSON object, with the reason."""
    return A.malformed(Feed(spark, folder).parsed)


def cdc_filter_database(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the business or configuration database (exact, case-sensitive)."""
    return A.database_filter(*parsed_feed(spark, folder))


def cdc_filter_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Events that are not snapshot start or complete markers."""
    return A.marker_filter(Feed(spark, folder).parsed)


def cdc_filter_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose row image has at least one column."""
    return A.empty_filter(Feed(spark, folder).parsed)


def cdc_admit(spark: SparkSession, folder: str) -> DataFrame:
    """The admission filter: well-formed events of the two databases, no markers, non-empty images."""
    return A.admitted_records(*parsed_feed(spark, folder))


def cdc_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per change type and how many pass admission."""
    return A.type_counts(*parsed_feed(spark, folder))


def cdc_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly admitted events per database, table and type."""
    return A.change_counts(*parsed_feed(spark, folder))


def cdc_ddl_events(spark: SparkSession, folder: str) -> DataFrame:
    """Schema-change statements captured in the feed."""
    return A.ddl_events(Feed(spark, folder).parsed)


def cdc_bootstrap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot replays per table: starts, completes, rows carried."""
    return A.bootstrap_runs(Feed(spark, folder).parsed)


def cdc_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Delay between source change and topic arrival, per table."""
    return A.arrival_lag(*parsed_feed(spark, folder))


def cdc_lag_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 of the arrival delay per table."""
    return A.lag_quantiles(*parsed_feed(spark, folder))


def cdc_distinct_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct changed rows per table."""
    return A.distinct_keys(*parsed_feed(spark, folder))


def cdc_hot_keys_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most often changed source rows and their share."""
    return A.hot_keys_topk(*parsed_feed(spark, folder))


def cdc_hot_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows taking at least one percent of all keyed changes."""
    return A.heavy_hitters(*parsed_feed(spark, folder))


def cdc_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Updates that change the key column, leaving the old row behind."""
    return A.key_changes(*parsed_feed(spark, folder))


def cdc_null_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Updates that set a column to null, which the sync does not store."""
    return A.null_updates(*parsed_feed(spark, folder))


def cdc_redelivery(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered again at a later position with the same key and value."""
    return A.redelivery(Feed(spark, folder).records)


def cdc_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events that arrive after a newer change of the same source row."""
    return A.late_events(*parsed_feed(spark, folder))


def cdc_type_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose type contradicts their row's history."""
    return A.type_anomalies(*parsed_feed(spark, folder))


def cdc_type_anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each kind of contradiction occurs, per source table."""
    return cdc_type_anomalies(spark, folder).groupBy("database", "table_name", "anomaly").agg(F.count("*").alias("events"))


def cdc_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns per table with first appearance and null counts."""
    return A.schema_drift(*parsed_feed(spark, folder))


def partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, offset range, resume position, time range."""
    return A.partition_offsets(Feed(spark, folder).records)


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of missing offsets inside each partition."""
    return A.offset_gaps(Feed(spark, folder).records)


def source_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The topic read from a chosen start offset per partition, inclusive."""
    feed = Feed(spark, folder)
    return from_offsets(feed.records, feed.table(T.START_OFFSETS))
