"""A Merkle manifest: one digest for a whole table, and what each row adds to it.

Rows are leaves. In each group they stand in order; every run of eight digests is
hashed into one above it, until one is left. The groups' digests are joined
into one root in the same way. Who holds the root can check any row from the row
and the digests beside its way up.

A parent keeps a copy of its hash's state before each of its children. When a
child changes, hashing resumes from that state with the new digest and the
children to its right; nothing to the left is read again.

Three levels make a block of up to 512 digests, which one task holds at a time.
A first pass folds blocks upwards, each pass over the blocks' digests being 512
times smaller than the one before. A second hands every block the digests
beside its way to the root, and each row's way is then folded inside its block.

Null values are told apart from empty ones. A null group comes first. Rows with the same
key are ordered by their digest; repeated rows are leaves of their own. An
empty table has no root.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropgrid.llm.common import stored
from dropgrid.session import materialize

#: Digests hashed into one, and levels folded in one block.
RUN, LEVELS = 8, 3
BLOCK = RUN**LEVELS


def written(value: Column) -> Column:
    """A value as it is hashed: its length in bytes, a colon and the value, or a dash for null."""
    text = value.cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf(*values: Column) -> Column:
    """The digest of a row's values, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*map(written, values)), 256)


class Parent:
    """A run of digests with the hash's state before each of them."""

    def __init__(self, children: list[str]):
        self.children, self.before, state = [child.encode() for child in children], [], hashlib.sha256()
        for child in self.children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest()

    def beside(self, slot: int) -> dict[str, str]:
        """The children to the left and to the right of `slot`."""
        return {"left": b"".join(self.children[:slot]).decode(), "right": b"".join(self.children[slot + 1 :]).decode()}


class Block:
    """The tree over a run of digests, `height` levels high."""

    def __init__(self, digests: list[str], height: int):
        self.levels: list[list[Parent]] = []
        for _ in range(height):
            self.levels.append([Parent(digests[i : i + RUN]) for i in range(0, len(digests), RUN)])
            digests = [parent.digest for parent in self.levels[-1]]
        (self.digest,) = digests

    def way(self, place: int) -> list[tuple[Parent, int]]:
        """The parents above a digest of the run, each with the slot that the way takes."""
        return [(level[place // RUN ** (i + 1)], place // RUN**i % RUN) for i, level in enumerate(self.levels)]


def resume(state, digest: str, right: bytes) -> str:
    """The digest of a run from its state before a child, the child's new digest and those to its right."""
    state = state.copy()
    state.update(digest.encode())
    state.update(right)
    return state.hexdigest()


#: A digest at a place of a tree that is `height` levels high, and the block that the digest stands for.
NODE = "tree string, place long, height int, digest string, from_tree string, from_place long"
#: The digests on both sides of a block's way to the root, lowest level first.
WAY = "tree string, place long, way array<struct<left string, right string>>"
BLOCK_KEY = ["tree", "block"]


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """Adds each row's `place` in its `tree`, from 0, and the tree's `height`.

    Rows are sorted over all tasks, those of a large tree over many of them. The
    rows that each task has of each tree are then counted and added up.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order))
    ordered = ordered.withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()})
    tree = Window.partitionBy("tree")
    before, last = F.sum("n").over(tree.orderBy("part")) - F.col("n"), F.sum("n").over(tree) - 1
    # The height is the number of digits of the last place, written to base RUN.
    height = F.when(last > 0, F.length(F.conv(last.cast("string"), 10, RUN))).otherwise(0)
    runs = ordered.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    runs = stored(runs.select("tree", "part", (before - F.col("first")).alias("shift"), height.alias("height")), "manifest")
    return ordered.join(runs, ["tree", "part"]).withColumn("place", F.col("line") + F.col("shift")).drop("part", "line", "shift")


def in_blocks(nodes: DataFrame) -> DataFrame:
    """`nodes` with the number of the block that each is in."""
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def block_of(rows: dict[str, list]) -> Block:
    """The tree over the rows of one block, which are in order."""
    return Block(rows["digest"], min(LEVELS, rows["height"][0]))


def levels_above(nodes: DataFrame) -> list[DataFrame]:
    """The digests of the blocks of `nodes`, those of the blocks of these, and so on up to one a tree."""

    def fold(table: pa.Table) -> pa.Table:
        rows = table.sort_by("place").to_pydict()
        tree, place, height = rows["tree"][0], rows["block"][0], max(0, rows["height"][0] - LEVELS)
        return pa.table({
            "tree": [tree], "place": [place], "height": pa.array([height], pa.int32()), "digest": [block_of(rows).digest],
            "from_tree": [tree], "from_place": [place],
        })

    found = []
    highest = nodes.agg(F.max("height")).first()[0] or 0
    for _ in range(max(1, math.ceil(highest / LEVELS))):
        level = in_blocks(nodes).select("tree", "block", "place", "height", "digest")
        nodes = materialize(level.groupBy(*BLOCK_KEY).applyInArrow(fold, NODE))
        found.append(nodes)
    return found


@dataclass(frozen=True)
class Manifest:
    """The rows in their places, the levels above them from low to high, each group's digest and the root."""

    rows: DataFrame
    levels: list[DataFrame]
    groups: DataFrame
    root: str | None


def build(rows: DataFrame) -> Manifest:
    """The manifest of rows that have a `group`, a `key` and a `digest`; other columns stay with them."""
    # Null becomes the empty name and all other names get a mark in front, so that null comes first.
    leaves = placed(rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))), "key", "digest")
    *inner, last = levels_above(leaves)
    groups = placed(last.drop("place", "height").withColumn("tree", F.lit("")), "from_tree")
    *outer, top = levels_above(groups)
    root = top.first()
    digests = stored(last.select("tree", F.col("digest").alias("group_digest")), "manifest")
    return Manifest(leaves, [*inner, groups, *outer, top], digests, root and root["digest"])


def ways(manifest: Manifest) -> DataFrame:
    """What stands beside the way to the root of every block of rows, as WAY."""

    def spread(table: pa.Table, above: pa.Table) -> pa.Table:
        rows, (upper,) = table.sort_by("place").to_pydict(), above["way"].to_pylist()
        block = block_of(rows)
        found = [[parent.beside(slot) for parent, slot in block.way(i)] + upper for i in range(len(rows["place"]))]
        return pa.table([rows["from_tree"], rows["from_place"], pa.array(found, above["way"].type)], ["tree", "place", "way"])

    *lower, top = manifest.levels
    known = top.select("tree", "place", F.expr("CAST(array() AS array<struct<left string, right string>>)").alias("way"))
    for nodes in reversed(lower):
        blocks = known.withColumnRenamed("place", "block").groupBy(*BLOCK_KEY)
        known = in_blocks(nodes).groupBy(*BLOCK_KEY).cogroup(blocks).applyInArrow(spread, WAY)
    return known


def fold(manifest: Manifest, new_digest: Column) -> DataFrame:
    """(key, digest, proof, folded_root) of every row.

    `proof` holds the digests beside the row's way, from its own run to the
    root. `folded_root` is the root that follows from them if the row's digest
    were `new_digest`: it equals the manifest's root only for a row that is unchanged.
    """

    def folded(table: pa.Table, above: pa.Table) -> pa.Table:
        table, (upper,) = table.sort_by("place"), above["way"].to_pylist()
        rows = table.to_pydict()
        block = block_of(rows)
        # The states of the runs above the block, each before the block's own slot.
        states = [(hashlib.sha256(pair["left"].encode()), pair["right"].encode()) for pair in upper]
        rest = "".join(pair["left"] + pair["right"] for pair in upper)
        proofs, roots = [], []
        for i, digest in enumerate(rows["new_digest"]):
            way = block.way(i)
            for parent, slot in way:
                digest = resume(parent.before[slot], digest, b"".join(parent.children[slot + 1 :]))
            for state, right in states:
                digest = resume(state, digest, right)
            roots.append(digest)
            proofs.append("".join("".join(parent.beside(slot).values()) for parent, slot in way) + rest)
        return pa.table([table["tree"], table["key"], table["digest"], proofs, roots], ["tree", "key", "digest", "proof", "folded_root"])

    rows = in_blocks(manifest.rows.withColumn("new_digest", new_digest)).select(
        *BLOCK_KEY, "place", "height", "key", "digest", "new_digest"
    )
    kind = rows.schema["key"].dataType.simpleString()
    blocks = ways(manifest).withColumnRenamed("place", "block").groupBy(*BLOCK_KEY)
    schema = f"tree string, key {kind}, digest string, proof string, folded_root string"
    return rows.groupBy(*BLOCK_KEY).cogroup(blocks).applyInArrow(folded, schema).join(manifest.groups, "tree").drop("tree")
