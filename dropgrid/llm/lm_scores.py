"""Text probabilities from a byte model that mixes hashed-context bit predictors.

Each bit of a text's next byte is predicted from the last one, two, three and
four bytes, and from the current word so far. Every context's zeros and ones, counted over all training texts, lie in a
hashed table. The predictions are combined in the logistic domain with weights
that a gate selects, by the bit's place and the longest context seen before.
Weights are learned online in each partition of the training texts, each text's
own occurrence taken out of the counts, and averaged. A last map, also learned, corrects the
mix by how often its level came true. The sum over all bits is the text's
log probability; an end mark is part of it, so texts of all lengths share one.

Beside it stands a unigram baseline over words. Its counts grow with the
corpus and are never held in one place: texts are dealt to blocks, each block
asks for its distinct words, and the summed counts return to the blocks.

A null or empty text has its end mark only. With no training texts the bits
are scored as even and no word is known. Repeated rows are scored each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropgrid.llm.common import remainder, texts
from dropgrid.session import materialize

#: Contexts: one to four bytes, and the word so far.
ORDERS = 5
CELL_BITS = 22
SEGMENTS = 64
LEVELS = 33
#: Grams that a task remembers, as a power of two.
KNOWN_BITS = 22
#: Bytes of text in one block.
BLOCK_BYTES = 32 * 2**20

_U = np.uint64
#: Texts have no byte 255.
NO_GRAM = _U(2**64 - 1)
#: For every byte: its bits from the highest, and where the bits before lead to among the cells of half a byte.
BITS = np.arange(256) >> np.arange(7, -1, -1)[:, None] & 1
NODES = np.array([[1 << bit % 4 | (byte >> 8 - bit) & (1 << bit % 4) - 1 for byte in range(256)] for bit in range(8)])


def slices(texts: pa.Array, most: int = 2**16) -> Iterator[list[str]]:
    """The texts in order, in lists of up to `most` bytes or one text: what follows takes some hundred bytes a byte."""
    rows, size = [], 0
    for text in texts:
        length = text.as_buffer().size
        if rows and size + length > most:
            yield rows
            rows, size = [], 0
        rows.append(text.as_py())
        size += length
    if rows:
        yield rows


@lru_cache(maxsize=1)
def powers(size: int) -> list[np.ndarray]:
    """The first 2**size powers of an odd number and of its inverse."""
    found = [np.full(2**size, base, _U) for base in (0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64))]
    for values in found:
        values[0] = 1
        np.multiply.accumulate(values, out=values)
    return found


def grams(rows: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with what it is predicted from, and where each text begins.

    One number holds the byte, the four bytes before it, and 24 bits of a hash
    of the current word so far.
    """
    coded = [t.encode() + b"\0" for t in rows]
    raw = np.frombuffer(bytes(4) + bytes(4).join(coded), np.uint8)
    lengths = np.array([len(t) for t in coded])
    packed = raw.astype(_U)
    for back in range(1, 5):
        packed[back:] |= raw[:-back].astype(_U) << _U(8 * back)
    # Sums of bytes times growing powers give a word's hash as a difference,
    # moved back to the first power.
    power, inverse = (values[: len(raw)] for values in powers(len(raw).bit_length()))
    before = np.concatenate([[_U(0)], np.cumsum((raw.astype(_U) + _U(1)) * power, dtype=_U)[:-1]])
    place = np.arange(len(raw))
    blank = (raw <= 32) & (place < len(raw) - 1)
    begin = np.maximum.accumulate(np.concatenate([[0], np.where(blank, place + 1, 0)[:-1]]))
    word = (before - before[begin]) * inverse[begin]
    packed |= ((word ^ (word >> _U(29))) * _U(0xBF58476D1CE4E5B9)) >> _U(40) << _U(40)
    starts = np.cumsum([0, *lengths[:-1]])
    own = np.ones(len(raw), bool)
    own[(starts + 4 * np.arange(len(rows)))[:, None] + np.arange(4)] = False
    return packed[own], starts


def contexts(own: np.ndarray) -> list[np.ndarray]:
    """Hashes of what each gram's byte is predicted from: the last one to four bytes, and the word so far."""
    found = []
    for order in range(1, ORDERS + 1):
        context = own >> _U(40) if order == ORDERS else (own >> _U(8)) & _U((1 << 8 * order) - 1)
        h = context * _U(0x9E3779B97F4A7C15) + _U(order)
        found.append((h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93))
    return found


def slots(own: np.ndarray) -> np.ndarray:
    """Where a task remembers each gram."""
    return ((own * _U(0x9E3779B97F4A7C15)) >> _U(64 - KNOWN_BITS)).view(np.int64)


def by_bit(values: np.ndarray, own: np.ndarray) -> np.ndarray:
    """A row for each bit, with what `values` has for each gram's byte."""
    return values.take((own & _U(255)).view(np.int64), axis=1)


def cells(context: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The table cell of each gram's context at each of its byte's eight bits.

    The cells of half a byte lie side by side, so that they are fetched together.
    """
    line = lambda h: ((h * _U(0x9FB21C651E98DF25)) >> _U(64 - CELL_BITS)).view(np.int64)
    at = by_bit(NODES, own)
    at[:4] ^= line(context)
    at[4:] ^= line(context + (own >> _U(4) & _U(15) | _U(16)) * _U(0xC2B2AE3D27D4EB4F))
    return at


class Mixer:
    """Predicts the bits of grams from the count table, weights and correction map."""

    def __init__(self, table: np.ndarray, weights: np.ndarray | None = None, levels: np.ndarray | None = None):
        self.weights = np.full((ORDERS, 8 * (ORDERS + 1)), 0.3) if weights is None else weights
        self.levels = np.zeros((2, 8 * LEVELS)) if levels is None else levels
        self.table = table

    def prepare(self) -> Mixer:
        """Ends learning: works out what scoring looks up."""
        zeros, ones = self.table.view(np.uint32).reshape(-1, 2).T
        self.logits = np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05)), dtype=np.float32)
        # Only cells without counts are 0.
        self.logits[(self.logits == 0) & (self.table > 0)] = 1e-6
        self.known, self.values = np.full(2**KNOWN_BITS, NO_GRAM), np.zeros(2**KNOWN_BITS, np.float32)
        return self

    def mixed(self, x: list[np.ndarray], seen: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The weighted sum of the predictions in the logistic domain, and the gate."""
        gate = np.repeat(np.arange(8) * (ORDERS + 1), x[0].shape[1]).reshape(x[0].shape)
        longest = np.zeros(gate.shape, np.int64)
        for order, known in enumerate(seen, 1):
            np.copyto(longest, order, where=known)
        gate += longest
        t = sum(weights.astype(np.float32)[gate] * part for weights, part in zip(self.weights, x))
        return np.clip(t, -12, 12), gate

    def learn(self, own: np.ndarray, counts: np.ndarray, rate: float = 0.1, step: int = 4096) -> None:
        """Goes through the grams once: predict, then correct the weights and the map."""
        for at in range(0, len(own), step):
            part, n = own[at : at + step], np.tile(counts[at : at + step].astype(float), 8)
            one, x, seen = by_bit(BITS, part), [], []
            # The gram itself is taken out of the counts.
            itself = np.where(one, _U(1 << 32), _U(1))
            for context in contexts(part):
                others = self.table[cells(context, part)] - itself
                pair = others.view(np.uint32).reshape(*one.shape, 2) + np.float32(0.05)
                x.append(np.log(pair[..., 1] / pair[..., 0], dtype=np.float32))
                seen.append(others > 0)
            t, gate = self.mixed(x, seen)
            error, gate = (one - 1 / (1 + np.exp(-t))).ravel() * n, gate.ravel()
            mass = np.bincount(gate, n, self.weights.shape[1]) + 1
            for weights, values in zip(self.weights, x):
                weights += rate * np.bincount(gate, error * values.ravel(), len(mass)) / mass
            place = self.level(t) + one * (8 * LEVELS)
            self.levels += np.bincount(place.ravel(), n, self.levels.size).reshape(self.levels.shape)

    def level(self, t: np.ndarray) -> np.ndarray:
        return np.rint((t + 12) * ((LEVELS - 1) / 24)).astype(np.int64) + np.arange(8)[:, None] * LEVELS

    def log10(self, own: np.ndarray, step: int = 4096) -> np.ndarray:
        """The log probability of each gram's last byte after the others."""
        total, (zeros, ones) = np.zeros(len(own)), self.levels
        for at in range(0, len(own), step):
            part = own[at : at + step]
            x = [self.logits[cells(context, part)] for context in contexts(part)]
            t = self.mixed(x, [values != 0 for values in x])[0].astype(float)
            p, level = 1 / (1 + np.exp(-t)), self.level(t)
            p = (p + (ones[level] + 8 * p) / ((zeros + ones)[level] + 8)) / 2
            total[at : at + step] = np.log10(np.where(by_bit(BITS, part), p, 1 - p)).sum(axis=0)
        return total

    def scores(self, rows: list[str]) -> np.ndarray:
        """The log10 probability of each text."""
        own, starts = grams(rows)
        slot = slots(own)
        found = self.values[slot].astype(np.float64)
        new = np.flatnonzero(self.known[slot] != own)
        distinct, at = np.unique(own[new], return_inverse=True)
        # Rounded as it is kept, so that a score does not depend on what was seen before.
        values, slot = self.log10(distinct).astype(np.float32), slots(distinct)
        found[new] = values[at]
        self.known[slot], self.values[slot] = distinct, values
        return np.add.reduceat(found, starts)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The grams of a partition and their counts, in no order.

    Counts gather in a table of fixed size. A gram that has to make room for
    another is handed on, so it can come again with further counts.
    """
    known, counts = np.full(2**KNOWN_BITS, NO_GRAM), np.zeros(2**KNOWN_BITS, np.int64)
    for batch in batches:
        for rows in slices(batch["text"]):
            own = grams(rows)[0]
            slot = slots(own)
            old = known[slot] == own
            np.add.at(counts, slot[old], 1)
            new, n = np.unique(own[~old], return_counts=True)
            slot = slots(new)
            leaving = np.unique(slot[counts[slot] > 0])
            yield known[leaving], counts[leaving]
            known[slot] = new
            stays = known[slot] == new
            counts[slot[stays]] = n[stays]
            yield new[~stays], n[~stays]
    rest = counts > 0
    yield known[rest], counts[rest]


def count_table(training: DataFrame) -> np.ndarray:
    """Zeros and ones in every cell, over all training texts: a table of fixed size, 32 MB.

    A cell is one number: its zeros, and its ones times 2**32.
    """
    width = 2**CELL_BITS // SEGMENTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(2**CELL_BITS, _U)
        for gathered, counts in _counted(batches):
            for at in range(0, len(gathered), 4096):
                part = gathered[at : at + 4096]
                n = counts[at : at + 4096].astype(_U) << (by_bit(BITS, part).astype(_U) << _U(5))
                for context in contexts(part):
                    np.add.at(table, cells(context, part).ravel(), n.ravel())
        parts = [table[at : at + width].tobytes() for at in range(0, 2**CELL_BITS, width)]
        yield pa.RecordBatch.from_pydict({"segment": range(SEGMENTS), "counts": parts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(batch["segment"].to_pylist(), batch["counts"]):
                own = np.frombuffer(counts.as_py(), "<u4")
                sums[segment] = np.minimum(sums.get(segment, 0) + own.astype(np.int64), 2**32 - 1)
        yield pa.RecordBatch.from_pydict(
            {"segment": pa.array(sums, pa.int64()), "counts": pa.array([s.astype("<u4").tobytes() for s in sums.values()], pa.binary())}
        )

    schema = "segment long, counts binary"
    table = np.zeros(2**CELL_BITS, _U)
    for r in training.select("text").mapInArrow(count, schema).repartition("segment").mapInArrow(add, schema).collect():
        table[r.segment * width : (r.segment + 1) * width] = np.frombuffer(r.counts, _U)
    return table


def train(training: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The count table, mixing weights and correction map, all learned from every given text."""
    table = count_table(training)
    shared = training.sparkSession.sparkContext.broadcast(table)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, mass = Mixer(shared.value), 0
        for own, n in _counted(batches):
            mixer.learn(own, n)
            mass += int(n.sum())
        if mass:
            yield pa.RecordBatch.from_pydict({"mass": [mass], "weights": [mixer.weights.ravel()], "levels": [mixer.levels.ravel()]})

    fresh = Mixer(table)
    found = training.select("text").mapInArrow(learn, "mass long, weights array<double>, levels array<double>")
    weights, levels, mass = np.zeros(fresh.weights.size), np.zeros(fresh.levels.size), 0
    for r in found.collect():
        weights, levels, mass = weights + r.mass * np.array(r.weights), levels + np.array(r.levels), mass + r.mass
    return table, (weights / mass).reshape(fresh.weights.shape) if mass else fresh.weights, levels.reshape(fresh.levels.shape)


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores all texts with models learned from those for which `held_out` (a condition on doc_id) does not hold.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (the
    word baseline) and score (the byte model), both as log10 probabilities.
    """
    own = texts(docs).withColumn("held_out", held_out)
    model = docs.sparkSession.sparkContext.broadcast(train(own.filter("not held_out")))
    total = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = own.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(total // BLOCK_BYTES + 1)))

    def words(table: pa.Table) -> pa.Table:
        counts: Counter = Counter()
        for held, text in zip(table["held_out"].to_pylist(), table["text"]):
            found = text.as_py().encode().lower().split()
            counts.update(dict.fromkeys(found, 0) if held else found)
        block = pa.array([table["block"][0].as_py()] * len(counts), pa.int64())
        return pa.table([block, pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["block", "word", "n"])

    asked = blocks.groupBy("block").applyInArrow(words, "block long, word binary, n long")
    answers = asked.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")).filter("n > 0")
    answers = answers.select("word", "n", F.posexplode("blocks").alias("place", "block"))

    def judge(table: pa.Table, counts: pa.Table) -> pa.Table:
        logs = dict(zip(counts["word"].to_pylist(), np.log10(counts["n"].to_numpy() + 0.5).tolist()))
        mixer, unknown, out = Mixer(*model.value).prepare(), float(np.log10(0.5)), []
        for rows in slices(table["text"]):
            for text, value in zip(rows, mixer.scores(rows).tolist()):
                found = list(map(logs.get, text.encode().lower().split()))
                missing = found.count(None)
                out.append((len(found), len(found) - missing, sum(filter(None, found)) + unknown * missing, value))
        # Each word is counted as distinct in the first block that asked for it.
        first = int((counts["place"].to_numpy() == 0).sum())
        columns = [pa.array(c) for c in zip(*out)] if out else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
        new = pa.array([first, *[0] * (len(out) - 1)][: len(out)], pa.int64())
        return pa.table([table["doc_id"], table["held_out"], *columns, new], ["doc_id", "held_out", "words", "known", "logs", "score", "new"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, words long, known long, logs double, score double, new long"
    found = materialize(blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(judge, schema))
    training = F.col("held_out") == F.lit(False)
    ends, tokens, distinct = found.agg(
        F.count_if(training), F.coalesce(F.sum(F.when(training, F.col("words") + 1)), F.lit(0)), F.coalesce(F.sum("new"), F.lit(0))
    ).first()
    distinct += ends > 0
    each = F.log10(F.lit(tokens + 0.5 * (distinct + 1)))
    return found.select(
        "doc_id", "held_out",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.log10(F.lit(ends + 0.5)) - (F.col("words") + 1) * each).alias("base_score"),
        "score",
    )


def held_out_fifth() -> Column:
    """A fifth of the documents, by a checksum of the id."""
    return remainder(F.col("doc_id"), 5) == 1
