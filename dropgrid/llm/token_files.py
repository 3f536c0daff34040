"""Token ids as flat binary files with 64-bit document offsets, for memory-mapped training readers.

The documents are range-partitioned by id, and each partition is written as
three flat little-endian files: `part-N.ids` (all ids, 16 bits each where the
vocabulary allows, else 32), `part-N.offsets` (signed 64-bit, one more than
documents: where each document begins within the part) and `part-N.docs`
(signed 64-bit document ids). The prefix sum of the parts' lengths gives the
place of a part in the whole sequence.

The folder must be on storage that every executor has mounted, since the files
are mapped into memory. A file appears under its name only when complete, so a
task that is run again replaces its own files. A null text is an empty text; a
null document id comes first and is stored as the least 64-bit number; every
row is written, also repeated ones.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropgrid.llm.common import texts
from dropgrid.llm.words import ByteAlphabet, Units

NO_ID = -(2**63)
PARTS = "part long, kind string, n_docs long, n_tokens long"


def mounted(folder: str) -> str:
    """The plain path of a folder; only mounted file systems can be mapped into memory."""
    uri = urlparse(folder)
    if uri.scheme not in ("", "file"):
        raise ValueError(f"{folder} is not a mounted folder; token files are mapped into memory")
    return uri.path


@cache
def encoder(path: str, end_id: int) -> tuple[str, Units]:
    """The ids' NumPy type and the encoded units, kept for all tasks of a worker process."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    kind = "<u2" if max(tokenizer.get_vocab_size() - 1, end_id) < 65_536 else "<u4"
    model, alphabet = tokenizer.model, ByteAlphabet(tokenizer)

    def encode(unit: str) -> bytes:
        if unit.removeprefix(" ").isalpha():  # one word, which needs no splitting
            return np.array([t.id for t in model.tokenize(unit.translate(alphabet))], kind).tobytes()
        return np.array(tokenizer.encode(unit, add_special_tokens=False).ids, kind).tobytes()

    return kind, Units(encode)


def write_tokens(docs: DataFrame, path: str, folder: str, end_id: int) -> DataFrame:
    """Encodes all texts with the tokenizers file `path`, each followed by `end_id`, into `folder`.

    Returns one row per written part: part, kind (the ids' NumPy type), n_docs,
    n_tokens and start, the number of ids in all parts before it.
    """
    spark, target = docs.sparkSession, mounted(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, units = encoder(path, end_id)
        end = np.array([end_id], kind).tobytes()
        os.makedirs(target, exist_ok=True)
        context = TaskContext.get()
        part, at, n_docs = context.partitionId(), 0, 0
        names = {end: f"{target}/part-{part:06d}.{end}" for end in ("ids", "offsets", "docs")}
        own = {end: f"{name}.{context.taskAttemptId()}" for end, name in names.items()}
        with open(own["ids"], "wb") as ids, open(own["offsets"], "wb") as offsets, open(own["docs"], "wb") as numbers:
            offsets.write(np.array([0], "<i8").tobytes())
            for batch in batches:
                lengths = []
                for text in batch["text"]:
                    encoded = units.of(text.as_py()) + end
                    ids.write(encoded)
                    lengths.append(len(encoded) // len(end))
                offsets.write((at + np.cumsum(lengths, dtype="<i8")).tobytes())
                numbers.write(batch["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                at, n_docs = at + sum(lengths), n_docs + len(batch)
        for end, name in names.items():
            os.replace(own[end], name)
        yield pa.RecordBatch.from_pydict({"part": [part], "kind": [kind], "n_docs": [n_docs], "n_tokens": [at]})

    ordered = texts(docs).repartitionByRange(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    ordered = ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    parts = sorted(ordered.mapInArrow(write, PARTS).collect())
    starts = np.cumsum([0, *(p.n_tokens for p in parts)]).tolist()
    rows = [(*p, start) for p, start in zip(parts, starts) if p.n_docs]
    return spark.createDataFrame(rows, f"{PARTS}, start long")


def read_tokens(parts: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files of `folder`.

    `start` counts the ids of all documents before it; `ids_crc32` is the
    checksum of the ids as little-endian unsigned 32-bit integers.
    """
    source = mounted(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.to_pylist():
                name = f"{source}/part-{p['part']:06d}"
                ids = np.memmap(f"{name}.ids", p["kind"], "r")
                offsets = np.memmap(f"{name}.offsets", "<i8", "r")
                numbers = np.memmap(f"{name}.docs", "<i8", "r")
                for at in range(0, len(numbers), 10_000):
                    bounds = offsets[at : at + 10_001]
                    own = np.array(numbers[at : at + 10_000])
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(own, pa.int64(), mask=own == NO_ID),
                            pa.array(bounds[:-1] + p["start"], pa.int64()),
                            pa.array(np.diff(bounds), pa.int64()),
                            pa.array(sums, pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    spread = parts.repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
