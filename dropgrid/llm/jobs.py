"""The corpus operators applied to the `documents` table of a folder.

Each function takes (spark, folder) and returns one row per document, with
digests in place of long outputs where an operator returns texts or files.
"""

from __future__ import annotations

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropgrid.llm import decontaminate, exact_dedup, host_quality, lm_scores, manifest, secrets, toxicity
from dropgrid.llm.common import documents, new_folder, remainder, tokenizer_path
from dropgrid.llm.fill_middle import fill_middle, restore
from dropgrid.llm.near_dedup import near_duplicates
from dropgrid.llm.pieces import encode_pieces
from dropgrid.llm.sharding import shard
from dropgrid.llm.token_counts import prefix_counts
from dropgrid.llm.token_files import read_tokens, write_tokens


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts, from a digest index made for this load."""
    table = f"text_digests_{uuid.uuid4().hex}"
    found = exact_dedup.deduplicate(documents(spark, folder), table)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"), "copies")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials by pattern, and all spans that patterns or character models report."""
    found = secrets.find_secrets(documents(spark, folder))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, secrets.PATTERNS),
        F.sha2(secrets.listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        secrets.listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document holds, also with other parameters."""
    return decontaminate.judge(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Exact token counts, and which texts go over `limit` tokens."""
    found = prefix_counts(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all texts to binary files in a new shared folder and reads each document's entry back."""
    target = new_folder(spark, "token-files")
    parts = write_tokens(documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), target, end_id=2)
    return read_tokens(parts, target)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all texts as counts and checksums, and whether decoding gives the text back."""
    return encode_pieces(documents(spark, folder), tokenizer_path("piece_bpe_32k.model")).drop("ids")


def balanced_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, in shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shard(documents(spark, folder).select("doc_id", "text"), shards).select(
        "doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"), toxicity.usable_for_training())
    return toxicity.score(docs, *model).select(
        "doc_id", (~toxicity.usable_for_training()).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return near_duplicates(documents(spark, folder))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every text under a byte model and a word baseline learned from four fifths of them."""
    return lm_scores.score(documents(spark, folder), lm_scores.held_out_fifth())


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, by their own text and by how their source fares."""
    found = host_quality.judge(documents(spark, folder), F.col("source"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("own_failed").alias("base_failed"), "kept", "host_failed",
    )


def middle_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Every text in fill-in-the-middle form and restored from it, as digests."""
    return restore(fill_middle(documents(spark, folder))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of the documents by language, tried on documents of which a third lost their capitals."""
    docs = documents(spark, folder)
    digest = lambda text: manifest.leaf(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    altered = F.when(remainder(F.col("doc_id"), 3) == 0, digest(F.translate("text", ascii_uppercase, ascii_lowercase)))
    rows = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), digest(F.col("text")).alias("digest"), altered.alias("altered"))
    made = manifest.build(rows)
    root = F.lit(made.root).cast("string")
    return manifest.fold(made, F.coalesce("altered", "digest")).select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), F.col("group_digest").alias("subroot"), root.alias("root"),
        F.sha2("proof", 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == root).alias("verified"),
    )
