"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text: the SHA-256 of the text
without blanks, and the document that stands for it. It is bucketed and sorted
by the digest, so a new load meets it in a sort-merge join in which only the
load's narrow digest rows move. Texts themselves are never shuffled.

Two texts are equal when they are identical after deleting every blank. Of
equal texts in one load, the one with the most characters stays, then the one
with the smallest id; a text that the index already has stays with the
document recorded there. Rows that repeat a document (same id, same text) are
one document and are returned once; `group_size` counts them all. A null text
is an empty text; a null id comes after all other ids.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropgrid.llm.common import BLANKS, texts

INDEX_COLUMNS = "digest binary, keep_id bigint, keep_chars int, group_size bigint"


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, chars) of every row."""
    t = texts(docs)
    bare = F.translate("text", BLANKS, "")
    return t.select("doc_id", F.unhex(F.sha2(bare.cast("binary"), 256)).alias("digest"), F.length("text").alias("chars"))


def _groups(found: DataFrame) -> DataFrame:
    """One row per digest: the document that stays and the number of rows."""
    best = F.max_by(F.struct("doc_id", "chars"), F.struct("chars", F.col("doc_id").isNotNull(), -F.col("doc_id")))
    return found.groupBy("digest").agg(best.alias("b"), F.sum("copies").alias("group_size")).select(
        "digest", F.col("b.doc_id").alias("keep_id"), F.col("b.chars").alias("keep_chars"), "group_size"
    )


def open_index(spark: SparkSession, table: str, buckets: int = 64) -> DataFrame:
    """The index table, created empty if there is none.

    `buckets` is fixed when the table is made: choose it so that a bucket of
    the finished index (about 60 bytes a distinct text) fits a task.
    """
    if not spark.catalog.tableExists(table):
        empty = spark.createDataFrame([], INDEX_COLUMNS)
        empty.write.bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table)
    return spark.table(table)


def deduplicate(docs: DataFrame, table: str, buckets: int = 64) -> DataFrame:
    """Adds the new texts of `docs` to the index `table` and judges every document.

    Returns one row per document: doc_id, keep_id, group_size (rows of this
    load with the text, or recorded with it when it was indexed), kept, digest
    and chars. Loading the same documents again gives the same answer.
    """
    spark = docs.sparkSession
    index = open_index(spark, table, buckets)
    found = digests(docs).groupBy("digest", "doc_id", "chars").agg(F.count("*").alias("copies"))
    new = _groups(found).join(index.select("digest"), "digest", "left_anti")
    # Each bucket's rows in one task: otherwise every task writes a small file for every bucket.
    new = new.repartition(F.pmod(F.hash("digest"), F.lit(buckets)))
    new.write.mode("append").bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table)
    # The digest's text form as the key: both sides are then exchanged for this
    # join, so adaptive execution can split a text that has very many copies.
    known = spark.table(table).select(
        F.hex("digest").alias("key"), "keep_id", "keep_chars", "group_size"
    )
    same = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    return (
        found.withColumn("key", F.hex("digest"))
        .join(known, "key")
        .select("doc_id", "keep_id", "group_size", same.alias("kept"), "digest", "chars", "copies")
    )


def drop_index(spark: SparkSession, table: str) -> None:
    """Forgets an index table; for indexes that served one load only."""
    try:
        spark.sql(f"DROP TABLE {table}")
    except AnalysisException as e:
        if e.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise


def without_copies(docs: DataFrame, verdict: DataFrame) -> DataFrame:
    """The rows of `docs` that `verdict` (from `deduplicate`) keeps, each document once, all columns."""
    kept = verdict.filter("kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.col("chars").alias("_chars"))
    own = docs.withColumn("_text", F.coalesce(docs["text"], F.lit("")))
    own = own.withColumn("_d", F.unhex(F.sha2(F.translate("_text", BLANKS, "").cast("binary"), 256)))
    match = own["doc_id"].eqNullSafe(kept["_id"]) & (own["_d"] == kept["_digest"]) & (F.length(own["_text"]) == kept["_chars"])
    return own.join(kept, match).dropDuplicates(["_id", "_digest"]).select(*docs.columns)
