"""Cleans the documents of a folder in five stages and encodes what remains.

Each stage is a function of (spark, docs, folder) that returns a DataFrame;
`run` writes each result as Parquet to the shared checkpoint folder and reads
it again as the next stage's documents. All stages but the last return the
rows that they keep, with the columns of `documents`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropgrid.llm import decontaminate, exact_dedup, toxicity
from dropgrid.llm.common import documents, new_folder, tokenizer_path
from dropgrid.llm.near_dedup import without_near_copies
from dropgrid.llm.pieces import encode_pieces


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that score as toxic; the labels of `folder` train the score."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"), toxicity.usable_for_training())
    return toxicity.without_toxic(docs, *model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_dedup.without_copies(docs, exact_dedup.deduplicate(docs, f"text_digests_{uuid.uuid4().hex}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the folder's benchmark."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether decoding gives its text back."""
    return encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents of `folder`; returns the last one's result."""
    docs, target = documents(spark, folder), new_folder(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{i}")
        docs = spark.read.parquet(f"{target}/{i}")
    return docs
