"""Benchmark decontamination by template windows.

Numbers, names and units become typed placeholders, so that a question stays
recognisable when only its parameters are changed. Windows of eight words of
the resulting templates are hash-joined with those of the benchmark. For
documents with a match, slot consistency is then checked on the raw words: two
slots of a window that hold the same value in the benchmark must hold the same
value in the document, and differing ones must differ.

A document is contaminated when five windows of one item follow each other in
it, which is a passage of twelve words (or all windows of a shorter item). Any
such passage covers a window that starts at a multiple of five, so the search
through all documents looks at every fifth window only and misses none.

Windows with few ordinary words say too little as templates and match only by
their raw words. Items of fewer than eight words match by all their raw words
in order; an item without words never matches. A null text
is an empty text; rows that share a doc_id are one document, which holds what
any of its texts holds; a text without any match is clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropgrid.llm.common import texts, with_computed

WINDOW = 8
#: So many windows must follow each other.
RUN_WINDOWS = 5
#: Windows with fewer ordinary words than this say too little as templates.
LEAST_WORDS = 4
#: A benchmark of up to so many windows is sent to every executor (24 bytes each); a larger one is joined by exchange.
BROADCAST_WINDOWS = 500_000

UNITS = "mm|cm|m|km|mg|g|kg|ml|l|s|min|h|hours?|minutes?|seconds?|days?|weeks?|years?|miles?|feet|inch(?:es)?|pounds?|dollars?|euros?|cents?|percent"


#: Marks that stand in front of names, numbers and units among the raw words.
NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"


def raw_words(text: Column) -> Column:
    """The lower-case words of a text, with a mark in front of names, numbers and units.

    Every capitalised word counts as a name, also at the beginning of a sentence:
    many questions begin with one, and a word's mark must not depend on what
    stands around a copied passage. A unit is a word of UNITS that follows a
    number. Each pattern starts with what is rare in a text, so that most places
    are passed over at once.
    """
    marked = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{N}])", NAME)
    marked = F.regexp_replace(marked, r"[.,](?<=\p{N}.)(?=\p{N})", "")
    marked = F.regexp_replace(marked, rf"(\p{{N}}) ?(?=(?:{UNITS})(?![\p{{L}}\p{{N}}]))", f"$1 {UNIT}")
    marked = F.regexp_replace(marked, r"(?=\p{N})(?<![\p{L}\p{N}])(?=\p{N}+(?![\p{L}\p{N}]))", NUMBER)
    return F.array_remove(F.split(F.lower(marked), r"[^\p{L}\p{N}\x01-\x03]+"), "")


def template(words: Column) -> Column:
    """Raw words with only the mark left of names, numbers and units."""
    return F.transform(words, lambda w: F.when(w < "\x04", F.substring(w, 1, 1)).otherwise(w))


def split_words(rows: DataFrame) -> DataFrame:
    """Replaces `text` by its raw words (`raw`) and their template (`words`)."""
    raw = with_computed(rows, "raw", raw_words(F.col("text"))).drop("text")
    return with_computed(raw, "words", template(F.col("raw")))


def window_starts(words: Column, stride: int) -> Column:
    """Every `stride`-th position, from 1, at which a window begins."""
    last = F.size(words) - WINDOW + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(stride))).otherwise(F.array().cast("array<int>"))


def plain(raw: Column) -> Column:
    """Raw words as one text without marks."""
    return F.translate(F.array_join(raw, " "), NAME + NUMBER + UNIT, "")


def window_hash(i: Column) -> Column:
    """The hash of the window at `i`: of its template, or of its raw words if few of them are ordinary."""
    words = F.slice("words", i, WINDOW)
    telling = F.size(F.filter(words, lambda w: w >= "\x04")) >= LEAST_WORDS
    return F.when(telling, F.xxhash64(words)).otherwise(F.xxhash64(plain(F.slice("raw", i, WINDOW))))


def short_starts(length: int) -> Column:
    """Every position at which `length` words begin."""
    last = F.size("raw") - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def windows(rows: DataFrame, short: list[int]) -> DataFrame:
    """Every window of `split_words` rows: `at` (from 1), `hash`, and its raw words in place of the document's.

    Runs of as many words as `short` lists are added, hashed by their raw words.
    """
    # Made inside the document's row: after an explode, each window would carry the whole text along.
    window = lambda i: F.struct(i.alias("at"), window_hash(i).alias("hash"), F.slice("raw", i, WINDOW).alias("raw"))

    def part(length: int) -> Column:
        own = lambda i: F.slice("raw", i, length)
        return F.transform(short_starts(length), lambda i: F.struct(i.alias("at"), F.xxhash64(plain(own(i))).alias("hash"), own(i).alias("raw")))

    every = F.concat(F.transform(window_starts(F.col("words"), 1), window), *map(part, short))
    return rows.select(*[c for c in rows.columns if c not in ("raw", "words")], F.inline(every))


def same_slots(a: Column, b: Column) -> Column:
    """Whether equal words stand at the same places of both windows."""
    pattern = lambda ws: F.transform(ws, lambda w: F.array_position(ws, w))
    return pattern(a) == pattern(b)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, windows): the benchmark items that each contaminated document holds."""
    rows = benchmark.select("item_id", F.coalesce(benchmark["text"], F.lit("")).alias("text")).distinct()
    rows = split_words(rows.withColumn("item_text", F.xxhash64("text"))).withColumn("size", F.size("raw")).persist()
    short = sorted(r[0] for r in rows.filter(F.col("size").between(1, WINDOW - 1)).select("size").distinct().collect())
    items = windows(rows.filter(F.col("size") >= WINDOW), []).drop("size")
    for length in short:
        items = items.union(windows(rows.filter(F.col("size") == length), [length]).drop("size"))
    items = items.persist()
    enough = F.least(F.greatest(F.col("size") - WINDOW + 1, F.lit(1)), F.lit(RUN_WINDOWS))
    needed = rows.select("item_id", "item_text", enough.alias("needed"))
    size, stride = items.count(), rows.filter(F.col("size") >= WINDOW).agg(F.min(enough)).first()[0] or 1
    hashes = items.select("hash").distinct()
    if size <= BROADCAST_WINDOWS:
        hashes = F.broadcast(hashes)
    t = texts(docs)
    part = lambda length: F.transform(short_starts(length), lambda i: F.xxhash64(plain(F.slice("raw", i, length))))
    probe = F.concat(F.transform(window_starts(F.col("words"), stride), window_hash), *map(part, short))
    probes = split_words(t).select("doc_id", F.explode(probe).alias("hash"))
    suspects = probes.join(hashes, "hash", "left_semi").select(F.col("doc_id").alias("_id")).distinct()
    suspected = t.join(suspects, t["doc_id"].eqNullSafe(suspects["_id"]), "left_semi")
    again = windows(split_words(suspected.withColumn("doc_text", F.xxhash64("text"))), short)
    known = items.select(
        "hash", "item_id", "item_text", F.col("at").alias("item_at"), F.col("raw").alias("item_raw")
    )
    hits = again.join(hashes, "hash", "left_semi").join(known, "hash")
    hits = hits.filter(same_slots(F.col("raw"), F.col("item_raw")) | (plain(F.col("raw")) == plain(F.col("item_raw"))))
    # Windows that follow each other in both texts have the same distance and,
    # numbered in order, the same difference between place and number. Windows
    # of a repeated document row get equal numbers.
    line = ["doc_id", "doc_text", "item_id", "item_text", "distance"]
    hits = hits.withColumn("distance", F.col("at") - F.col("item_at"))
    hits = hits.withColumn("run", F.col("at") - F.dense_rank().over(Window.partitionBy(*line).orderBy("at")))
    runs = hits.groupBy(*line, "run").agg((F.max("at") - F.min("at") + 1).alias("windows"))
    return (
        runs.join(needed, ["item_id", "item_text"])
        .filter(F.col("windows") >= F.col("needed"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("windows").alias("windows"))
    )


def judge(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, contaminated, item_ids (ascending)."""
    leaks = find_leaks(docs, benchmark).groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    ids = docs.select("doc_id")
    none = F.array().cast(leaks.schema["item_ids"].dataType)
    return ids.join(leaks, ids["doc_id"].eqNullSafe(leaks["_id"]), "left").select(
        "doc_id", F.col("item_ids").isNotNull().alias("contaminated"), F.coalesce("item_ids", none).alias("item_ids")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, all columns."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["_id"]), "left_anti")
