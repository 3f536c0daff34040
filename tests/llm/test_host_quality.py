"""Measures against plain counting, and hosts that pull their pages down; all texts are made up."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from dropgrid.llm.host_quality import judge, measure, prior

WORD = re.compile(r"[^\x20\x09-\x0D]+")
GOOD = " ".join(f"word{i}" for i in range(40))


def counted(text: str) -> tuple[int, ...]:
    """The same measures, word by word."""
    words = WORD.findall(text)
    passages = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(passages)
    repeated = {i + j for i, p in enumerate(passages) if times[p] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counting():
    draw = random.Random(7)
    parts = ["a ", "b ", "é", "\n", " ", "\x0b", " ", "#", "日本 ", "\x1c"]
    texts = ["", " \n ", GOOD, GOOD + " " + GOOD] + ["".join(draw.choices(parts, k=draw.randrange(80))) for _ in range(2000)]
    for text in texts:
        assert measure(text.encode()) == counted(text)


def test_long_text_takes_seconds():
    text = "same words all over again and " * 200_000
    assert measure(text.encode())[-1] == 1_200_000


def test_prior_follows_the_difference_between_hosts():
    # Two hosts of ten pages: 5 and 5 failures differ less than by chance, 10 and 0 are as different as can be.
    assert prior(2, 20, 200.0, 10, 5.0) == (0.5, 0.0)
    assert prior(2, 20, 200.0, 10, 10.0) == (0.5, 1.0)
    assert prior(1, 5, 25.0, 2, 0.8) == (0.4, 0.0)


def test_bad_hosts_lose_good_pages(spark):
    pages = [("good", GOOD)] * 60 + [("bad", GOOD)] * 5 + [("bad", "too short")] * 55 + [("new", "too short"), ("new", GOOD)]
    pages += [(None, "too short"), (None, GOOD), (None, None)] + [(f"site{i}", GOOD) for i in range(20)]
    rows = [(i, text, host, "extra") for i, (host, text) in enumerate(pages)] + [(None, GOOD, "good", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, host string")
    found = judge(docs, F.col("source")).collect()
    assert len(found) == len(rows)
    kept = Counter((r.host, r.kept) for r in found)
    assert kept["bad", True] == 0 and kept["good", True] == 61 and kept["site3", True] == 1
    # One failure in two pages says little about a host; pages without a host stand alone.
    assert kept["new", True] == 1 and kept[None, True] == 1 and kept[None, False] == 2


def test_no_documents(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string, source string"), F.col("source")).collect() == []
