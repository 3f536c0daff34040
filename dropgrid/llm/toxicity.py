"""Toxicity from class-conditional Kneser-Ney models of words' characters.

Each class, toxic and ordinary, has a model of the next character of a word
given the word so far (up to eight characters, fewer where a class lacks them). Absolute discounting moves
mass from what a class has seen to a model of both classes together, itself
smoothed by the number of distinct words that continue a context, so a rare
expression that says nothing about the class scores alike under both. A
word's evidence is its log-likelihood ratio. A text's length-normalised
evidence, the mean over its words, is taken above several levels, and a
logistic curve turns it into a score.

A null or empty text has no words and gets the score that the curve gives to
no evidence. Texts are scored whole; copies of a text score alike.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropgrid.llm.common import few_rows, kept, remainder, texts

CONTEXT = 8
#: Lengths of the contexts that are tried where the longest is unknown.
SHORTER = (3,)
LONGEST_WORD = 24
DISCOUNT = 0.95
#: Text up to the next punctuation mark. Marks belong to what they follow.
UNMARKED = re.compile(r"[^!-/:-@\[-`{-~\u2010-\u205e\u3001-\u301f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")
#: Evidence of a word counts above each of these levels.
LEVELS = (0.0, 1.0, 2.0, 4.0)


def pieces(word: str) -> list[str]:
    """A word between blanks; a long one as several pieces, which together hold all of it.

    Long words, such as whole sentences of scripts without blanks, are split
    after punctuation. What is still long is cut, and each later piece begins
    with the characters before it as its context instead of a blank.
    """
    if len(word) <= LONGEST_WORD:
        return [f" {word} "]
    starts = [0, *(m.start() for m in UNMARKED.finditer(word) if m.start()), len(word)]
    found = []
    for a, b in zip(starts, starts[1:]):
        marked = f" {word[a:b]} "
        found.append(marked[: LONGEST_WORD + 2])
        found += [marked[at - CONTEXT : at + LONGEST_WORD] for at in range(LONGEST_WORD + 2, len(marked), LONGEST_WORD)]
    return found


def places(piece: str) -> range:
    """The places of a piece's characters that are predicted."""
    return range(1 if piece[0] == " " else CONTEXT, len(piece))


def contexts(piece: str, i: int) -> list[str]:
    """What the character at `i` is predicted from, the longest first."""
    return [piece[max(0, i - CONTEXT) : i], *(piece[i - n : i] for n in SHORTER if n < min(i, CONTEXT))]


class Evidence(dict):
    """Words and their log-likelihood ratios, toxic to ordinary, kept for up to `most` words."""

    def __init__(self, ratios: dict[str, dict[str, float]], most: int = 600_000):
        super().__init__()
        self.ratios, self.most = ratios, most

    def __missing__(self, piece: str) -> float:
        total = 0.0
        for i in places(piece):
            known = next((self.ratios[c] for c in contexts(piece, i) if c in self.ratios), {})
            total += known.get(piece[i], 0.0)
        if len(self) < self.most:
            self[piece] = total
        return total

    def features(self, text: str) -> list[float]:
        """Mean evidence above each level, and whether the text has words."""
        found = np.array([self[p] for w in text.lower().split() for p in pieces(w)])
        if not len(found):
            return [0.0] * (len(LEVELS) + 2)
        above = [math.sqrt(np.maximum(found - level, 0).mean()) for level in LEVELS]
        return [*above, float(np.clip(found.mean(), -1, 1)), 1 / math.sqrt(len(found))]


def log_ratios(counts: list[tuple[str, int, int]]) -> dict[str, dict[str, float]]:
    """Per context and next character the log ratio of the classes' probabilities.

    `counts` has words with their ordinary and toxic occurrences. Contexts that
    one class lacks say nothing and are left out.
    """
    seen = [defaultdict(Counter), defaultdict(Counter)]
    distinct = {2: defaultdict(Counter), 0: defaultdict(Counter)}
    # Only contexts that toxic texts have can say something; they are few.
    wanted = {c for w, _, toxic in counts if toxic for p in pieces(w) for i in places(p) for c in contexts(p, i)}
    for word, *occurrences in counts:
        for piece in pieces(word):
            for i in places(piece):
                for context in contexts(piece, i):
                    if context in wanted:
                        for own, n in zip(seen, occurrences):
                            if n:
                                own[context][piece[i]] += n
                for length, own in distinct.items():
                    own[piece[i - min(i, length) : i]][piece[i]] += 1

    def smoothed(own: Counter, character: str, below: float, discount: float) -> float:
        return (max(own[character] - discount, 0) + discount * len(own) * below) / own.total()

    found = {}
    for context in seen[0].keys() & seen[1].keys():
        both = seen[0][context] + seen[1][context]
        found[context] = ratios = {}
        for character in both:
            p = smoothed(distinct[0][""], character, 1 / 256, 0.75)
            p = smoothed(distinct[2][context[-2:]], character, p, 0.75)
            p = smoothed(both, character, p, 0.75)
            ordinary, toxic = (smoothed(own[context], character, p, DISCOUNT) for own in seen)
            ratios[character] = math.log(toxic / ordinary)
    return found


def fit_curve(x: np.ndarray, y: np.ndarray, strength: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression with a constant, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + strength * weights
        weights -= np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + strength * np.eye(len(weights)), slope)
    return weights


def train(docs: DataFrame, labels: DataFrame, usable: Column, most: int = 6_000) -> tuple[dict, np.ndarray]:
    """The log ratios and the curve's weights, from labelled documents for which `usable` holds.

    `usable` is a condition on doc_id. At most about `most` labelled documents
    are used, chosen by a hash of their ids; a quarter of them fits the curve,
    the others the character models.
    """
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter(usable)
    n = known.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_000))
    known = known.filter(draw < int(1_000_000 * min(1, most / max(n, 1))))
    rows = texts(docs).join(known, "doc_id").withColumn("curve", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).persist()
    words = rows.filter("not curve").select("toxic", F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).filter("word != ''")
    occurrences = [F.count_if(F.col("toxic") == k) for k in (0, 1)]
    counts = [tuple(r) for r in words.groupBy("word").agg(*occurrences).toLocalIterator()]
    ratios = log_ratios(counts)
    evidence = Evidence(ratios)
    judged = [(evidence.features(r.text), r.toxic) for r in rows.filter("curve").select("text", "toxic").toLocalIterator()]
    rows.unpersist()
    if not judged:
        return ratios, np.zeros(len(LEVELS) + 3)
    return ratios, fit_curve(np.array([x for x, _ in judged]), np.array([y for _, y in judged], float))


def _scores(evidence: Evidence, weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    x = np.array([[*evidence.features(t.as_py() or ""), 1.0] for t in batch["text"]]).reshape(-1, len(weights))
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def _shared_model(docs: DataFrame, ratios: dict, weights: np.ndarray) -> Callable[[], tuple[Evidence, np.ndarray]]:
    """Gives tasks the evidence of words, which a worker process keeps from task to task, and the curve's weights."""
    model, key = docs.sparkSession.sparkContext.broadcast((ratios, weights)), ("toxicity", uuid.uuid4().hex)
    return lambda: kept(key, lambda: (Evidence(model.value[0]), model.value[1]))


def score(docs: DataFrame, ratios: dict, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) of every row, from 0 to 1."""
    model = _shared_model(docs, ratios, weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence, weights = model()
        for batch in few_rows(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_scores(evidence, weights, batch))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, ratios: dict, weights: np.ndarray, limit: float = 0.5) -> DataFrame:
    """The rows of `docs` that score below `limit`, all columns."""
    model = _shared_model(docs, ratios, weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence, weights = model()
        for batch in few_rows(batches):
            yield batch.filter(pa.array(_scores(evidence, weights, batch) < limit))

    return docs.mapInArrow(run, docs.schema)


def usable_for_training() -> Column:
    """Labels of a fifth of the documents, by a checksum of the id, are never learned from."""
    return remainder(F.col("doc_id"), 5) != 0
