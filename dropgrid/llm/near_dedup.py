"""Near-duplicate groups by HyperMinHash sketches, banding and verification.

A document is the set of its five-word shingles. Its sketch has 80 minimum
hashes, each compressed to two bytes: the count of leading zeros and ten bits
of mantissa. Documents with equal sets form one class, and only classes are
compared. Classes that agree in all five registers of one of 48 bands meet in
a bucket. There every class is compared with one pivot, never with all others:
first by the Jaccard similarity that the registers suggest, corrected for
chance agreement, then on the full sets. Groups that a bucket still keeps
apart are compared with further pivots until a new choice of pivots finds
hardly any links. Pivots join large groups cheaply, but cannot rule out links between
the others. So the classes of buckets that still hold several groups are then
searched for all remaining links: sets of the least similarity share one of
their rarest shingles, and all classes of different groups that do so are
compared. At the least linked similarity, 0.75, two classes share a bucket with
a probability above 0.9999.

Words are runs of characters other than blanks, with A-Z in lower case. A text
of fewer than five words has one shingle, all of it; an empty or null text has
none and is linked with nothing. Rows without an id are linked with nothing
and kept, with no component. Rows that repeat an id belong to one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropgrid.llm.common import free_kept, texts
from dropgrid.llm.components import components
from dropgrid.session import materialize

WORDS = 5
REGISTERS = 80
BAND = 5
BANDS = 48
LEAST_PERCENT = 75
#: Pairs whose sketches suggest less than this are not verified: more than four standard errors below the limit.
LEAST_ESTIMATE = 0.55
#: Shingles are ordered by how often their cell occurs. Shared cells cost time, never a link.
ORDER_CELLS = 2**22

_random = np.random.default_rng(20)
_TIMES = _random.integers(2**63, size=REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _random.integers(2**63, size=REGISTERS, dtype=np.uint64)
_PLACES = _random.integers(2**63, size=WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BANDS = np.concatenate([_random.permutation(REGISTERS).reshape(-1, BAND) for _ in range(BANDS * BAND // REGISTERS)])


class WordHashes(dict):
    """64-bit hashes of words, kept for up to half a million words."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(self) < 500_000:
            self[word] = found
        return found


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(text: str, hashes: dict) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    words = text.encode().lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(h) < WORDS:
        return _mixed((h * _PLACES[: len(h)]).sum(keepdims=True) + np.uint64(len(h))) if len(h) else h
    n = len(h) - WORDS + 1
    return np.unique(_mixed(sum(h[i : i + n] * _PLACES[i] for i in range(WORDS))))


def registers(own: np.ndarray) -> np.ndarray:
    """The compressed minimum hashes of a shingle set."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for at in range(0, len(own), 2048):
        least = np.minimum(least, (own[at : at + 2048, None] * _TIMES + _PLUS).min(axis=0))
    mantissa, exponent = np.frexp(least.astype(np.float64))
    return (np.clip(64 - exponent, 0, 63) * 1024 + ((mantissa - 0.5) * 2048).astype(int)).astype("<u2")


def chance_agreement() -> np.ndarray:
    """The probability that a register agrees for unrelated sets, by the sizes' binary logarithms."""
    zeros, mantissa = np.meshgrid(np.arange(64), np.arange(1024), indexing="ij")
    low = (1024 + mantissa) / 2.0 ** (11 + zeros)
    high = low + 1 / 2.0 ** (11 + zeros)
    falls = np.array([(np.exp(-low * 2.0**s) - np.exp(-high * 2.0**s)).ravel() for s in range(32)])
    return falls @ falls.T


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, registers) per row; equal sets have equal set_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(t.as_py(), hashes) for t in batch["text"]]
            names = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(map(len, sets), pa.int64()),
                    pa.array(names, pa.binary()),
                    pa.array([registers(s).tobytes() for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_id", "registers"],
            )

    return texts(docs).mapInArrow(run, "doc_id long, n_shingles long, set_id binary, registers binary")


def buckets(classes: DataFrame) -> DataFrame:
    """(key, node): the buckets of each class that other classes share, with their sizes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            own = np.array([np.frombuffer(r.as_py(), "<u2") for r in batch["registers"]], np.uint64).reshape(-1, REGISTERS)
            keys = np.broadcast_to(number, (len(own), BANDS))
            for i in range(BAND):
                keys = _mixed(keys * np.uint64(65_537) + own[:, _BANDS[:, i]])
            nodes = np.repeat(batch["node"].to_numpy(), BANDS)
            yield pa.RecordBatch.from_pydict({"key": keys.ravel().view(np.int64), "node": nodes})

    found = classes.select("node", "registers").mapInArrow(run, "key long, node long")
    shared = found.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    return found.join(shared, "key")


def _side(table: DataFrame, side: str) -> DataFrame:
    return table.select(*[F.col(c).alias(side if c == "node" else f"{side}_{c}") for c in table.columns])


def likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sizes and registers allow a link, with the estimated similarity."""
    chance = chance_agreement()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.array([np.frombuffer(r.as_py(), "<u2") for r in batch[c]]).reshape(-1, REGISTERS) for c in ("a_registers", "b_registers"))
            n, m = (batch[c].to_numpy() for c in ("a_n_shingles", "b_n_shingles"))
            by_chance = chance[np.log2(n).astype(int), np.log2(m).astype(int)]
            estimate = ((a == b).mean(axis=1) - by_chance) / (1 - by_chance)
            own = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(estimate)], ["a", "b", "estimate"])
            yield own.filter(pa.array(estimate >= LEAST_ESTIMATE))

    sized = classes.select("node", "n_shingles", "registers")
    both = pairs.join(_side(sized, "a"), "a").join(_side(sized, "b"), "b")
    near = F.least("a_n_shingles", "b_n_shingles") * 100 >= F.greatest("a_n_shingles", "b_n_shingles") * LEAST_PERCENT
    return both.filter(near).mapInArrow(run, "a long, b long, estimate double")


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that reach the similarity on their full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(batch["a_shingles"], batch["b_shingles"]):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                good.append(100 * common >= LEAST_PERCENT * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    both = pairs.select("a", "b").join(_side(sets, "a"), "a").join(_side(sets, "b"), "b")
    return both.mapInArrow(run, "a long, b long")


def full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of the documents that stand for the given classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingles(t.as_py(), hashes).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["node", "shingles"])

    wanted = texts(docs).join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    return wanted.mapInArrow(run, "node long, shingles binary").dropDuplicates(["node"])


def cell_counts(sets: DataFrame) -> np.ndarray:
    """How often the shingles of each cell occur in the sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.concatenate([np.frombuffer(s.as_py(), np.uint64) for s in batch["shingles"]] or [np.zeros(0, np.uint64)])
            cells, counts = np.unique((own % np.uint64(ORDER_CELLS)).astype(np.int32), return_counts=True)
            yield pa.RecordBatch.from_pydict({"cell": cells, "n": counts})

    # A cell that occurs once is as rare as one that is not listed.
    found = sets.select("shingles").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).filter("n > 1").toArrow()
    counts = np.zeros(ORDER_CELLS, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest(sets: DataFrame) -> DataFrame:
    """(node, n, shingle, place, short): the rarest shingles of each set, one of which any linked set shares.

    With a set of at least its own size a set must share more than with a
    smaller one, so fewer of its shingles (`short`) have to be looked at.
    """
    counts = sets.sparkSession.sparkContext.broadcast(cell_counts(sets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                chosen, sizes, short = [], [], []
                for s in part["shingles"]:
                    own = np.frombuffer(s.as_py(), np.uint64)
                    own = own[np.lexsort((own, counts.value[own % np.uint64(ORDER_CELLS)]))]
                    chosen.append(own[: len(own) - -(-LEAST_PERCENT * len(own) // 100) + 1])
                    sizes.append(len(own))
                    short.append(np.arange(len(chosen[-1])) <= len(own) - -(-2 * LEAST_PERCENT * len(own) // (100 + LEAST_PERCENT)))
                lengths = np.array(list(map(len, chosen)))
                columns = {"node": np.repeat(part["node"].to_numpy(), lengths), "n": np.repeat(np.array(sizes), lengths), "shingle": np.concatenate(chosen).view(np.int64)}
                columns |= {"place": np.concatenate([np.arange(n) for n in lengths]), "short": np.concatenate(short)}
                yield pa.RecordBatch.from_pydict(columns)

    return sets.select("node", "shingles").mapInArrow(run, "node long, n long, shingle long, place long, short boolean")


def remaining_pairs(shared: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs (a, b) of different components that can still be linked, among the classes of mixed buckets."""
    members = shared.select("key", "node").join(nodes.select("node", "component"), "node")
    mixed = members.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    open_nodes = members.join(mixed.select("key"), "key", "left_semi").select("node", "component").distinct()
    found = materialize(rarest(sets).join(open_nodes, "node"))
    # A set shares at most what is left of it from here on. Where that is too little
    # even with the smallest set that has the shingle, it needs no partner here.
    smallest = found.filter("short").groupBy("shingle").agg(F.min("n").alias("smallest"))
    enough = (F.col("n") - F.col("place")) * (100 + LEAST_PERCENT) >= (F.col("n") + F.col("smallest")) * LEAST_PERCENT
    found = materialize(found.join(smallest, "shingle").filter(enough).drop("smallest"))
    several = found.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    found = materialize(found.join(several.select("shingle"), "shingle", "left_semi"))
    # By way of the other components of a shingle, so that the members of a large group never meet each other.
    # Of each, only those with a set that is small enough and has enough left.
    left = F.col("n") - F.col("place")
    others = found.groupBy("shingle", F.col("component").alias("other")).agg(F.min("n").alias("least_n"), F.max(left).alias("most_left"))
    a = found.filter("short").select("shingle", F.col("node").alias("a"), "component", F.col("n").alias("a_n"), F.col("place").alias("a_place"))
    possible = F.least(F.col("a_n") - F.col("a_place"), "most_left") * (100 + LEAST_PERCENT) >= (F.col("a_n") + F.col("least_n")) * LEAST_PERCENT
    a = a.join(others, "shingle").filter((F.col("component") != F.col("other")) & possible).drop("component", "least_n", "most_left")
    b = found.select("shingle", F.col("component").alias("other"), F.col("node").alias("b"), F.col("n").alias("b_n"), F.col("place").alias("b_place"))
    # If this is the first shingle that both have, they share at most the rest of either.
    common = F.least(F.col("a_n") - F.col("a_place"), F.col("b_n") - F.col("b_place"))
    enough = common * (100 + LEAST_PERCENT) >= (F.col("a_n") + F.col("b_n")) * LEAST_PERCENT
    ordered = F.struct("a_n", "a") < F.struct(F.col("b_n").alias("a_n"), F.col("b").alias("a"))
    return a.join(b, ["shingle", "other"]).filter(ordered & enough).select("a", "b").distinct()


def merge(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """`nodes` with the components joined that the links (a, b) connect."""
    of = nodes.select("node", "component")
    joined = links.join(_side(of, "a"), "a").join(_side(of, "b"), "b")
    merged = components(joined.select(F.col("a_component").alias("a"), F.col("b_component").alias("b")))
    moved = merged.select(F.col("node").alias("component"), F.col("component").alias("_to"))
    nodes = nodes.join(moved, "component", "left")
    return materialize(nodes.select("node", "central", F.coalesce("_to", "component").alias("component")))


def link_classes(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, component) of all classes that are linked with others."""
    shared = materialize(buckets(classes))
    # A text from which many others were derived shares more and larger buckets
    # than they share with each other, so it makes the best first pivot.
    central = shared.groupBy("node").agg(F.sum("size").alias("central"))
    nodes = materialize(central.withColumn("component", F.col("node")))
    sets = materialize(full_sets(docs, nodes))
    tested, size = None, nodes.count()
    for choice in count():
        rank = F.col("central") if choice == 0 else F.xxhash64("node", F.lit(choice))
        members = shared.select("key", "node").join(nodes.select("node", "component", rank.alias("rank")), "node")
        pivots = members.groupBy("key").agg(
            F.max(F.struct("rank", "node", "component")).alias("p"), F.min("component").alias("least"), F.max("component").alias("most")
        )
        pivots = pivots.filter("least < most").select("key", F.col("p.node").alias("pivot"), F.col("p.component").alias("with"))
        pairs = members.join(pivots, "key").filter("component != with")
        pairs = pairs.select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = materialize(likely(pairs, classes))
        links = materialize(linked(pairs, sets))
        # So few links are left to the last search: even if all are of one group, its pairs are no more than the classes.
        if links.count() ** 2 <= size:
            if choice:
                break
            continue
        tested = pairs if tested is None else tested.union(pairs)
        nodes = merge(nodes, links)
    links = materialize(linked(materialize(likely(remaining_pairs(shared, nodes, sets), classes)), sets))
    return (nodes if links.isEmpty() else merge(nodes, links)).select("node", "component")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row: the smallest id of each group stays."""
    own = materialize(sketches(docs))
    classes = own.filter("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    )
    classes = materialize(classes)
    groups = link_classes(docs, classes)
    # The set's text form as the key makes both sides be exchanged for this
    # join, so adaptive execution can split a set that very many rows have.
    named = classes.select("set_id", "node").join(groups, "node", "left").select(
        F.hex("set_id").alias("key"), F.coalesce("component", "node").alias("found")
    )
    known = own.select("doc_id", "n_shingles", F.hex("set_id").alias("key")).join(named, "key", "left")
    component = F.when(F.col("n_shingles") > 0, F.least("found", "doc_id") + F.col("doc_id") * 0).otherwise(F.col("doc_id"))
    return known.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stand for their group, all columns."""
    dropped = near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_id"], "left_anti")
