"""Inputs shared by the query functions.

A query function takes ``(spark, folder)``, where ``folder`` holds the
stored topic (``cdc_log.parquet``), the rule table and the source
snapshots, and returns a DataFrame.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.config import SyncConfig
from dimflow.operators import envelope as E
from dimflow.plans.sync import SyncPlan
from dimflow.sinks.batches import path_exists
from dimflow.sources import tables as T


CONFIG_SUFFIX = "_config"


# Names the databases of a stored feed, as {"business_db": ..., "config_db": ...}.
SETTINGS_FILE = "deployment.json"


def stored_settings(spark: SparkSession, folder: str) -> dict[str, str]:
    """The settings file beside the tables; empty if there is none."""
    path = f"{folder}/{SETTINGS_FILE}"
    return json.loads(spark.read.text(path, wholetext=True).first()[0]) if path_exists(spark, path) else {}


def config_of(records: DataFrame, **settings) -> SyncConfig:
    """The databases that a stored feed without a settings file is about.

    Rules are changed in the configuration database, which is named like the
    business database with a suffix; of several such databases, the one with
    most rule changes counts. Without rule changes, the business database is the
    one with most events. ``settings`` are further fields of the result.
    """
    changes = E.parse_records(records.where(F.col("value").contains(f'"{T.RULE_TABLE}"'))).where(
        (F.col("table_name") == T.RULE_TABLE) & F.col("database").endswith(CONFIG_SUFFIX))
    every = E.parse_records(records).where(F.col("database").isNotNull())
    for events in (changes, every):
        found = events.groupBy("database").count().orderBy(F.desc("count"), "database").first()
        if found:
            name = found.database.removesuffix(CONFIG_SUFFIX)
            return SyncConfig(name, name + CONFIG_SUFFIX, **settings)
    return SyncConfig("", CONFIG_SUFFIX, **settings)


class Feed:
    """The topic and rule table of one folder, parsed lazily."""

    def __init__(self, spark: SparkSession, folder: str, **settings):
        self.spark = spark
        self.folder = folder
        self.settings = settings

    @cached_property
    def config(self) -> SyncConfig:
        names = stored_settings(self.spark, self.folder)
        return SyncConfig(**names, **self.settings) if names else config_of(self.records, **self.settings)

    def table(self, name: str) -> DataFrame:
        return T.read_table(self.spark, self.folder, name)

    @cached_property
    def records(self) -> DataFrame:
        return T.read_topic_log(self.spark, self.folder)

    @cached_property
    def parsed(self) -> DataFrame:
        return E.parse_records(T.spread(self.records))

    def events_of(self, *tables: str) -> DataFrame:
        """Admitted events of the named source tables. Records whose text can't
        name one of them are not parsed."""
        records = self.records.where(E.may_name_table(tables))
        return E.admit(E.parse_records(T.spread(records)), self.config).where(F.col("table_name").isin(*tables))

    @cached_property
    def rule_rows(self) -> DataFrame:
        return self.table(T.RULE_TABLE)

    @cached_property
    def plan(self) -> SyncPlan:
        """The whole feed as one batch after the stored rules."""
        return SyncPlan(self.records, seed_rules=self.rule_rows, config=self.config)

    def plan_with(self, **kwargs) -> SyncPlan:
        return SyncPlan(self.records, config=self.config, **kwargs)


def parsed_feed(spark: SparkSession, folder: str) -> tuple[DataFrame, SyncConfig]:
    """What the audits take: the parsed records and the feed's databases."""
    feed = Feed(spark, folder)
    return feed.parsed, feed.config


def distinct_routed(plan: SyncPlan) -> DataFrame:
    """Routed events, one per record position."""
    return plan.routed.dropDuplicates(["batch", "topic", "partition", "offset"])


