"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def feed_databases() -> tuple[str, str]:
    """Names of the business and the configuration database, told from where
    the rules of the stored feed change."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "cdc_log.parquet")
    name = duckdb.sql(
        "SELECT regexp_extract(value, '\"database\": *\"([^\"]*)_config\"', 1) AS name "
        f"FROM read_parquet('{path}') WHERE contains(value, '\"table_process_dim\"') AND name <> '' "
        "GROUP BY name ORDER BY count(*) DESC LIMIT 1").fetchall()[0][0]
    return name, f"{name}_config"
