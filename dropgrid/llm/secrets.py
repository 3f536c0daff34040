"""Secret scan: credential patterns, and strings that look random to a character model.

Three patterns find credentials by their form. Beside them, every longer run
of token characters is judged by two first-order Markov models of its
characters: one learned from the values that the patterns caught (random
strings), one from the other words and identifiers of the same documents. A
run whose mean log-likelihood ratio favours "random" is reported as well,
unless it overlaps a pattern's match. Everything is Spark SQL: positions come
from splitting a text at its matches and adding up the lengths.

A null text is an empty text and has no spans. With no credential to learn
from, the two models are equal and no run is reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropgrid.llm.common import texts

#: Kind and pattern, in the order in which kinds are listed for equal starts.
PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
}
#: The least length of an assigned value.
LEAST_VALUE = 6
#: Runs that the character models judge, and the characters that they know.
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Array of SPAN for the leftmost non-overlapping matches; positions in characters, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(f"array<{SPAN}>")

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        one = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value")
        )
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(one.cast(SPAN))).alias("out"))

    pairs = F.zip_with(
        F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda g, v: F.struct(g.alias("gap"), v.alias("value"))
    )
    summed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda acc: acc["out"])
    return F.when(text.rlike(pattern), summed).otherwise(none)


def by_pair(word: Column, value) -> Column:
    """`value` of each character of a word and the next one, in one pass over the word."""
    pairs = F.length(word) - 1
    characters = F.split(word, "")
    return F.zip_with(F.slice(characters, 1, pairs), F.slice(characters, 2, pairs), value)


def pattern_spans(text: Column) -> Column:
    """All pattern matches that hold a credential, as an array of SPAN."""
    assign, *others = (spans(text, p, kind, i) for i, (kind, p) in enumerate(PATTERNS.items()))
    value = lambda s: F.regexp_extract(s["value"], PATTERNS["assign"], 2)
    return F.concat(F.filter(assign, lambda s: F.length(value(s)) >= LEAST_VALUE), *others)


def train(docs: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of each pair of ALPHABET characters, row by row.

    Learned from every document in which a pattern matches: the caught values
    are samples of random strings, all other words of six or more characters
    samples of ordinary ones. Only the pair counts come to the driver, at most
    two for each pair of characters.
    """
    any_pattern = "|".join(f"(?:{p})" for p in PATTERNS.values())
    caught = texts(docs).filter(F.col("text").rlike(any_pattern))
    parts = caught.select(pattern_spans(F.col("text")).alias("found"), "text")
    secret = F.transform(
        "found", lambda s: F.when(s["kind"] == "assign", F.regexp_extract(s["value"], PATTERNS["assign"], 2)).otherwise(s["value"])
    )
    # Without the matches: in `key=value` the value would otherwise be part of an ordinary word.
    others = F.regexp_replace("text", any_pattern, " ")
    words = F.regexp_extract_all(others, F.lit("[A-Za-z0-9+/_=-]{6,}"), F.lit(0))
    parts = parts.select(secret.alias("secret"), words.alias("words")).select(
        F.explode(
            F.concat(
                F.transform("secret", lambda w: F.struct(w.alias("word"), F.lit(True).alias("random"))),
                F.transform(F.array_except("words", "secret"), lambda w: F.struct(w.alias("word"), F.lit(False).alias("random"))),
            )
        ).alias("w")
    )
    pair = F.explode(by_pair(F.col("w.word"), lambda a, b: F.concat(a, b)))
    counts = parts.filter(F.length("w.word") > 1).select("w.random", pair.alias("pair")).groupBy("random", "pair").count()
    known = {(r["random"], r["pair"]): r["count"] for r in counts.collect() if all(c in ALPHABET for c in r["pair"])}

    def log_p(random: bool, a: str) -> list[float]:
        row = [known.get((random, a + b), 0) + 0.5 for b in ALPHABET]
        return [math.log(x / sum(row)) for x in row]

    if not any(random for random, _ in known):
        return [0.0] * len(ALPHABET) ** 2
    return [x - y for a in ALPHABET for x, y in zip(log_p(True, a), log_p(False, a))]


def find_secrets(docs: DataFrame, least_ratio: float = 1.0) -> DataFrame:
    """(doc_id, base, added) per document: arrays of SPAN in order of start, then kind.

    `least_ratio` is the mean log-likelihood ratio per character pair from
    which a run counts as random.
    """
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in train(docs))), ",").cast("array<double>")
    code = lambda character: F.instr(F.lit(ALPHABET), character) - 1

    def mean_ratio(s: Column) -> Column:
        each = by_pair(s, lambda a, b: F.get(ratios, code(a) * len(ALPHABET) + code(b)))
        return F.aggregate(each, F.lit(0.0), lambda total, ratio: total + ratio) / (F.length(s) - 1)

    found = texts(docs).select(
        "doc_id", F.array_sort(pattern_spans(F.col("text"))).alias("base"), spans(F.col("text"), RUN, "random", len(PATTERNS)).alias("runs")
    )
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return found.select("doc_id", "base", F.filter("runs", lambda s: (mean_ratio(s["value"]) >= least_ratio) & apart(s)).alias("added"))


def listed(found: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
