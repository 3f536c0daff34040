"""Shared pieces of the corpus operators."""

from __future__ import annotations

import gc
import os
import uuid
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropgrid.session import checkpoint_dir

T = TypeVar("T")

#: The characters that separate words: space and \x09 to \x0D.
BLANKS = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """Only doc_id and text, with null texts as empty ones."""
    return docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"))


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id written as text, modulo `divisor`; a null id counts as the empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a folder that does not exist yet, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to a new shared folder and read back, so that it is computed once and its size is known."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def few_rows(batches: Iterator[pa.RecordBatch], most: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few texts twice."""
    for batch in batches:
        for at in range(0, len(batch), most):
            yield batch.slice(at, most)


_KEPT: dict = {}


def kept(key: tuple, make: Callable[[], T]) -> T:
    """What `make` returns for `key`, kept by a worker process for its later tasks.

    Only the latest is kept: a worker that goes on to other work frees it first.
    """
    if key not in _KEPT:
        free_kept()
        _KEPT[key] = make()
    return _KEPT[key]


def free_kept() -> None:
    """Frees what `kept` holds, for tasks that have no use for it."""
    if _KEPT:
        _KEPT.clear()
        gc.collect()  # an object that refers to itself would stay in memory until the next collection


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is computed once a row.

    The optimizer may copy a plain column's expression into each function that
    uses it, and inside a higher-order function it would then run for every
    element. Exploding an array of one element keeps it in one place.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
