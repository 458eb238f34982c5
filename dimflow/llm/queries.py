"""Jobs over the stored tables: each takes a session and the folder that holds
them as Parquet, and returns the operator's result for the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dimflow.llm import (bpe, collision_search, exact_dedup, fuzzy_lines, license_scan, mixing, personal_data,
                         simhash_dedup, target_sample, toxicity, vector_search)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer(folder: str | None = None) -> bpe.WordTokenizer:
    """The vocabulary of whole words in ``folder``, by default TOKENIZER_DIR."""
    return bpe.WordTokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return simhash_dedup.near_duplicate_report(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    return exact_dedup.document_copies(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mix_report(table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return bpe.round_trip_report(table(spark, folder, "documents"), word_tokenizer())


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    return license_scan.license_report(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data.personal_data_report(table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return fuzzy_lines.line_report(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return vector_search.nearest_neighbours(table(spark, folder, "embeddings"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return collision_search.near_embeddings(table(spark, folder, "embeddings"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    return target_sample.target_sample_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
