"""Byte-pair encoding through a table of distinct words.

Spark splits all texts into words and counts the distinct ones. The most
frequent, which make up most of all text, are encoded once, and every task gets
them as a table of bounded size. Their ids are put at the words' positions in
the text. Words outside the table hardly repeat, so they are encoded where they
stand. Decoding looks every id up in the vocabulary's table of pieces.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.storage import stored

FREQUENT_WORDS = 250_000
TEXTS_TOGETHER = 1_000  # of one task that are in memory with their ids
MAX_FREQUENT_BYTES = 64  # longer words are encoded where they stand
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def release_memory() -> None:
    """Give freed memory back to the system.

    A Python worker goes on to other tasks, and the C library would keep what
    many small allocations took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it, others release by themselves
    if trim:
        trim(0)


class WordTokenizer:
    """A tokenizers-library vocabulary that never joins words across white
    space. It travels to the tasks as text, so only the driver reads the file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = file.read()
        self._loaded = None

    def __getstate__(self):
        return {"definition": self.definition, "_loaded": None}

    @property
    def library(self):
        if self._loaded is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self._loaded = Tokenizer.from_str(self.definition)
            self._loaded.no_padding()
            self._loaded.no_truncation()
        return self._loaded

    def release(self) -> None:
        """Unload the library at the end of a task."""
        self._loaded = None
        release_memory()

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.library.encode_batch_fast(words, add_special_tokens=False)]

    def pieces(self) -> np.ndarray:
        """The vocabulary's pieces, at the place of their id."""
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        table = np.full(max(vocabulary.values(), default=-1) + 1, "", object)
        for piece, i in vocabulary.items():
            table[i] = piece
        return table


def word_table(texts: DataFrame, tokenizer: WordTokenizer, at_most: int) -> bytes:
    """The most frequent words in ``text`` and their ids, as an Arrow stream.

    These are all words above the smallest count that no more than ``at_most``
    words reach; long words are left out, so the table's size is bounded.
    """
    counts = stored(
        texts.select(F.explode(F.split("text", WHITE_SPACE)).alias("word"))
        .where((F.col("word") != "") & (F.octet_length("word") <= MAX_FREQUENT_BYTES)).groupBy("word").count(),
        "word-counts")
    # One row for each different count, of which there are few.
    until = F.sum("words").over(Window.orderBy(F.desc("count")))
    least = (counts.groupBy("count").agg(F.count("*").alias("words")).withColumn("until", until)
             .where(F.col("until") <= at_most).agg(F.min("count")).first()[0])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("ids", pa.array(tokenizer.encode(batch["word"].to_pylist()), pa.binary()))
        tokenizer.release()

    frequent = counts.where(F.col("count") >= F.lit(least)).select("word").mapInArrow(encoded, "word string, ids binary").toArrow()
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, frequent.schema) as writer:
        writer.write_table(frequent)
    return stream.getvalue().to_pybytes()


def _by_word(table: bytes) -> dict[bytes, bytes]:
    rows = pa.ipc.open_stream(table).read_all()
    return dict(zip(rows["word"].cast(pa.binary()).to_pylist(), rows["ids"].to_pylist()))


def encode(docs: DataFrame, tokenizer: WordTokenizer, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, one row each.

    ``docs`` has ``doc_id`` and ``text``; null is the empty text, and a text
    without words has no ids. ``ids`` holds little-endian unsigned 32-bit
    integers, the same that the whole text gives when it is encoded at once.
    ``frequent_words`` bounds the table that every task holds.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(word_table(texts, tokenizer, frequent_words))
    tokenizer.release()

    def all_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _by_word(table.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_TOGETHER):
                some = batch.slice(at, TEXTS_TOGETHER)
                ids = [_ids(text.as_py().encode().split(), known, tokenizer) for text in some["text"]]
                yield pa.RecordBatch.from_pydict({"doc_id": some["doc_id"], "ids": pa.array(ids, pa.binary())})
        del known
        tokenizer.release()

    return texts.mapInArrow(all_ids, f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary")


def _ids(words: list[bytes], known: dict[bytes, bytes], tokenizer: WordTokenizer) -> bytes:
    found = list(map(known.get, words))
    gaps = [i for i, ids in enumerate(found) if ids is None]
    for i, ids in zip(gaps, tokenizer.encode([words[i].decode() for i in gaps])):
        found[i] = ids
    return b"".join(found)


def decode(ids: Column, tokenizer: WordTokenizer) -> Column:
    """The pieces of all ids, joined by spaces, as a vocabulary without a
    decoder of its own gives them. Special tokens are kept."""
    pieces = tokenizer.pieces()

    @F.pandas_udf("string")
    def text(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            yield pd.Series([" ".join(pieces[np.frombuffer(bytes(x), "<u4")]) for x in column], dtype=object)
            release_memory()

    return text(ids)


def count_tokens(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def tokenized_documents(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the token ids of every document."""
    return encode(docs, tokenizer).select("doc_id", count_tokens(F.col("ids")).alias("n_tokens"), "ids")


def round_trip_report(documents: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them."""
    return encode(documents, tokenizer).select(
        "doc_id", count_tokens(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"))
