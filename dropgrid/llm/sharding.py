"""Shards of nearly equal bytes by histogram sort.

Every document gets a 64-bit key: first its text's hash, then its id's, so that
equal texts lie side by side and still can be parted where a shard is full.
Candidate boundaries are probed by counting exactly the bytes and rows below
them in all partitions; each round narrows the interval around every wanted
boundary, until the bytes below it are within the tolerance or no row lies
between. Only then do the documents move, once, each to its range. Shards
larger than a task's share are made of several ranges; the row counts below the
boundaries number the slots of all of them without another pass.

A null text takes no bytes besides the fixed ones of a record. Rows that repeat
both id and text stay together. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from dropgrid.session import materialize

#: Bytes of a record besides its text.
RECORD_BYTES = 16
#: Shards beyond this many bytes are made of several ranges, each the work of one task.
RANGE_BYTES = 256 * 2**20
#: Candidate boundaries tried at once around each wanted one.
PROBES = 64


def _below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exact bytes and rows with a key below each probe."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch["key"].to_numpy(), side="right")
            np.add.at(size, at, batch["size"].to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_pydict({"at": used, "size": size[used], "n": rows[used]})

    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    for r in keys.mapInArrow(count, "at long, size long, n long").groupBy("at").agg(F.sum("size"), F.sum("n")).collect():
        size[r[0]], rows[r[0]] = r[1], r[2]
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def find_boundaries(keys: DataFrame, ranges: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The keys at which ranges 1 and up begin, and the rows below each.

    `tolerance` is the accepted error as a share of a range's bytes.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = total * np.arange(1, ranges) / ranges
    low, high = np.full(ranges - 1, -(2**63)), np.full(ranges - 1, 2**63 - 1)
    low_rows, high_rows = np.zeros(ranges - 1, np.int64), np.full(ranges - 1, 2**62)
    best, best_rows, error = low.copy(), low_rows.copy(), wanted.copy()
    while True:
        open_ = np.flatnonzero((error > tolerance * total / ranges) & (high_rows - low_rows > 1))
        width = [(int(high[i]) - int(low[i])) for i in open_]
        open_ = np.array([i for i, w in zip(open_, width) if w > 1], int)
        if not len(open_):
            break
        tries = [[int(low[i]) + (int(high[i]) - int(low[i])) * k // PROBES for k in range(1, PROBES + 1)] for i in open_]
        probes = np.unique(np.array(tries, np.int64))
        size, rows = _below(keys, probes)
        for i in open_:
            near = int(np.abs(size - wanted[i]).argmin())
            if abs(size[near] - wanted[i]) <= error[i]:
                best[i], best_rows[i], error[i] = probes[near], rows[near], abs(size[near] - wanted[i])
            over = int(np.searchsorted(size, wanted[i], side="right"))  # the first probe with more bytes below than wanted
            if over and probes[over - 1] >= low[i]:
                low[i], low_rows[i] = probes[over - 1], rows[over - 1]
            if over < len(probes) and probes[over] <= high[i]:
                high[i], high_rows[i] = probes[over], rows[over]
    order = np.argsort(best, kind="stable")
    return best[order], best_rows[order]


def shard(docs: DataFrame, shards: int, tolerance: float = 0.01) -> DataFrame:
    """The rows of `docs` with `size`, `shard` (from 0) and `slot` (from 0 in each shard, without gaps).

    Columns of `docs` that have these names are replaced.
    """
    text_bits = F.xxhash64(F.coalesce(docs["text"], F.lit(""))).bitwiseAND(~0xFFFFFF)
    own = docs.withColumn("size", F.coalesce(F.octet_length(docs["text"]), F.lit(0)).cast("long") + RECORD_BYTES)
    own = own.withColumn("_key", text_bits.bitwiseOR(F.xxhash64(docs["doc_id"]).bitwiseAND(0xFFFFFF)))
    keys = materialize(own.select(F.col("_key").alias("key"), "size"))
    total = keys.agg(F.sum("size")).first()[0] or 0
    parts = max(1, -(-total // (shards * RANGE_BYTES)))
    begins, rows = find_boundaries(keys, shards * parts, tolerance)
    first = np.concatenate([[0], rows])
    offsets = first - np.repeat(first[::parts], parts)

    @pandas_udf("long")
    def range_of(key):
        return key.map(lambda k: 0) + np.searchsorted(begins, key.to_numpy(), side="right")

    @pandas_udf("long")
    def offset_of(number):
        return number.map(lambda n: int(offsets[n]))

    place = F.row_number().over(Window.partitionBy("_range").orderBy("_key", "doc_id"))
    return (
        own.withColumn("_range", range_of("_key"))
        .withColumn("_place", place)
        .withColumn("shard", F.floor(F.col("_range") / parts).cast("int"))
        .withColumn("slot", offset_of("_range") + F.col("_place") - 1)
        .drop("_range", "_place", "_key")
    )
