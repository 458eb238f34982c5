"""From raw documents to token ids: filter, deduplicate, mix and tokenize.

Each stage gets what the one before it kept, read from a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.llm.bpe import tokenized_documents
from dimflow.llm.exact_dedup import drop_exact_copies
from dimflow.llm.mixing import mixed_documents
from dimflow.llm.queries import table, word_tokenizer
from dimflow.llm.simhash_dedup import drop_near_duplicates
from dimflow.llm.storage import stored
from dimflow.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return tokenized_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near-duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("tokenizing", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
