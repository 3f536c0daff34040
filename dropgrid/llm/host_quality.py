"""Quality rules judged by host: a page goes when it fails itself or when its host mostly fails.

Each text is measured once (words, symbols, repeated lines and passages) and
held against a few rules. The failures are then added up by host. A host with
few pages says little about itself, so each rule's rate is shrunk towards the
rate of all hosts: the counts get a beta prior whose mean is the overall rate
and whose weight follows from how much hosts really differ. A host that is
expected to fail a rule on most of its pages is rejected, and all its pages
with it.

A null text is an empty text. Pages without a host are judged by their own
text only. Every row gives one row, repeated ones too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropgrid.llm.common import BLANKS, stored

#: What is counted in each text, in this order.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
#: The length of the passages that count as repeated when they occur twice.
WINDOW = 5
#: All bytes that start no character of a word: blanks, and the later bytes of longer characters.
NO_WORD_CHAR = BLANKS.encode() + bytes(range(0x80, 0xC0))

#: The rules, each true where a text fails it. Texts that fail one of the first two are never kept.
RULES = {
    "short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "same_lines": "10 * n_dup_lines > 3 * n_lines",
    "fragments": "word_chars < 2 * n_words",
}
OWN_RULES = ["short", "repetitive"]


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a passage of WINDOW words that the text has at least twice.

    Words become numbers, and passages are numbered by joining the number of a
    shorter passage with the next word's, so memory stays at a few numbers a word.
    """
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    passage, times = ids[:n], None
    for i in range(1, WINDOW):
        _, passage, times = np.unique(passage * len(known) + ids[i : i + n], return_inverse=True, return_counts=True)
        if len(times) == n:
            return 0
    edges = np.zeros(len(words) + 1, np.int64)
    twice = np.flatnonzero(times[passage] > 1)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> tuple[int, ...]:
    """The COUNTS of a text in UTF-8; bytes split at exactly the six ASCII blanks."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text.translate(None, NO_WORD_CHAR)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measures(docs: DataFrame, host: Column) -> DataFrame:
    """(doc_id, host, COUNTS) of every row."""
    rows = docs.select("doc_id", host.cast("string").alias("host"), F.coalesce(docs["text"], F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(text.as_py()) for text in batch["text"]], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["host"], *map(pa.array, found.T.copy())], ["doc_id", "host", *COUNTS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, host string, " + ", ".join(f"{c} long" for c in COUNTS))


def prior(hosts: int, pages: int, squares: float, failed: int, weighted: float) -> tuple[float, float]:
    """The overall failure rate of a rule, and the share of its variance that lies between hosts.

    `squares` sums the hosts' squared pages, `weighted` their squared failures
    over pages. The share compares the variance between hosts with that within
    them, as for any grouped yes-or-no outcome: 0 where hosts differ no more than by
    chance, or cannot show a difference because there is one host, or one page each.
    """
    mean = failed / pages
    if hosts < 2 or pages == hosts:
        return mean, 0.0
    between = (weighted - failed * mean) / (hosts - 1)
    within = (failed - weighted) / (pages - hosts)
    size = (pages - squares / pages) / (hosts - 1)
    variance = between + (size - 1) * within
    return mean, max(0.0, (between - within) / variance) if variance else 0.0


def host_rates(measured: DataFrame) -> DataFrame:
    """(host, pages, and for each rule the failure rate to expect of the host's pages).

    A beta prior with mean m and weight w gives the rate (k + w m) / (n + w). With
    w = 1 / share - 1 the same is written without dividing by the share.
    """
    failed = [F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()]
    hosts = measured.filter("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("pages"), *failed)
    sums = {"hosts": F.count("*"), "pages": F.sum("pages"), "squares": F.sum(F.col("pages") * F.col("pages") / 1.0)}
    for rule in RULES:
        sums |= {f"{rule}_k": F.sum(rule), f"{rule}_kk": F.sum(F.col(rule) * F.col(rule) / F.col("pages"))}
    total = hosts.agg(*[value.alias(name) for name, value in sums.items()]).first()
    rates = []
    for rule in RULES if total["hosts"] else []:
        mean, share = prior(total["hosts"], total["pages"], total["squares"], total[f"{rule}_k"], total[f"{rule}_kk"])
        rate = (share * F.col(rule) + (1 - share) * mean) / (share * F.col("pages") + 1 - share)
        rates.append(rate.alias(rule))
    return hosts.select("host", "pages", *(rates or RULES))


def judge(docs: DataFrame, host: Column, limit: float = 0.5) -> DataFrame:
    """(doc_id, host, COUNTS, own_failed, host_failed, kept) of every row.

    `host` names where a page comes from. A host fails when one rule's expected
    rate is above `limit`. Measures and failed hosts are written to the shared
    folder: texts are read once, and Spark knows the size of the list of hosts
    when it chooses the join.
    """
    measured = stored(measures(docs, host), "host-quality")
    failed = host_rates(measured).filter(F.greatest(*RULES) > limit).select("host", F.lit(True).alias("failed"))
    own = F.expr(" OR ".join(f"({RULES[r]})" for r in OWN_RULES))
    return (
        measured.join(stored(failed, "host-quality"), "host", "left")
        .withColumns({"own_failed": own, "host_failed": F.coalesce("failed", F.lit(False))})
        .select("doc_id", "host", *COUNTS, "own_failed", "host_failed", (~F.col("own_failed") & ~F.col("host_failed")).alias("kept"))
    )
