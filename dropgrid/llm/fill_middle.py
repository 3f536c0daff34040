"""Fill-in-the-middle training texts: the middle of a text moves behind its prefix and suffix.

Two cuts, drawn from a hash of the document's id, part a text into prefix,
middle and suffix. A sentinel is inserted before each part and neighbouring
blocks then change places inside one buffer: reversing each block and then
both together exchanges them without further copies of the text. The same
exchanges, made backwards, restore the text exactly.

A share of the documents stays plain; so do empty texts and those that hold a
sentinel, since they could not be restored. A null text is an empty text, and a
null id is hashed as the empty text. Every row gives one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dropgrid.llm.common import few_rows, texts

#: What is said of each document beside its id.
COLUMNS = ["n", "form", "prefix_chars", "middle_chars", "output"]


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Makes buffer[start:middle] and buffer[middle:end] change places, by three reversals."""
    for a, b in (start, middle), (middle, end), (start, end):
        part = buffer[a:b]
        part.reverse()
        buffer[a:b] = part


@dataclass(frozen=True)
class FillMiddle:
    """How texts are transformed.

    Of 100 documents, `plain` stay as they are; of 100 others, `suffix_first`
    put the suffix in front ("spm"), the rest the prefix ("psm"). `seed` changes
    all choices.
    """

    seed: str = "1"
    plain: int = 10
    suffix_first: int = 20
    prefix_mark: bytes = b"<P>"
    suffix_mark: bytes = b"<S>"
    middle_mark: bytes = b"<M>"

    def draws(self, doc_id: int | None) -> list[int]:
        """Four numbers of 32 bits for a document."""
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]

    def form_of(self, text: str, draws: list[int]) -> str:
        """'plain', 'psm' or 'spm'."""
        marks = self.prefix_mark, self.suffix_mark, self.middle_mark
        if not text or draws[2] % 100 >= 100 - self.plain or any(mark.decode() in text for mark in marks):
            return "plain"
        return "spm" if draws[3] % 100 < self.suffix_first else "psm"

    def transform(self, doc_id: int | None, text: str) -> tuple[int, str, int | None, int | None, bytes]:
        """Characters of the text, form, characters of prefix and middle (none if plain), and the new text."""
        draws = self.draws(doc_id)
        form = self.form_of(text, draws)
        if form == "plain":
            return len(text), form, None, None, text.encode()
        first, second = sorted(draw % (len(text) + 1) for draw in draws[:2])
        buffer = bytearray(text.encode())
        # Later cuts first, so that earlier ones keep their places.
        at_middle = len(text[:first].encode())
        at_suffix = at_middle + len(text[first:second].encode())
        for at, mark in (at_suffix, self.suffix_mark), (at_middle, self.middle_mark), (0, self.prefix_mark):
            buffer[at:at] = mark
        at_middle += len(self.prefix_mark)
        at_suffix += len(self.prefix_mark) + len(self.middle_mark)
        exchange(buffer, at_middle if form == "psm" else 0, at_suffix, len(buffer))
        return len(text), form, first, second - first, bytes(buffer)

    def restore(self, form: str, output: bytes) -> bytes:
        """The text that `transform` made `output` from.

        No text holds a sentinel, nor can its end and the next sentinel form
        one, so each is found where it was inserted.
        """
        if form == "plain":
            return output
        buffer = bytearray(output)
        suffix, middle = buffer.index(self.suffix_mark), buffer.index(self.middle_mark)
        if form == "psm":
            exchange(buffer, suffix, middle, len(buffer))
        else:
            exchange(buffer, 0, buffer.index(self.prefix_mark), len(buffer))
        for mark in self.suffix_mark, self.middle_mark, self.prefix_mark:
            at = buffer.rindex(mark)
            del buffer[at : at + len(mark)]
        return bytes(buffer)


def fill_middle(docs: DataFrame, how: FillMiddle = FillMiddle()) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row.

    `n` counts the text's characters, `output` is the text to train on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in few_rows(batches):
            columns = zip(*map(how.transform, part["doc_id"].to_pylist(), part["text"].to_pylist()))
            kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, columns, kinds)], ["doc_id", *COLUMNS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(made: DataFrame, how: FillMiddle = FillMiddle()) -> DataFrame:
    """Adds `restored`, the original text, to rows that have an `output` and its `form`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in few_rows(batches):
            found = map(how.restore, part["form"].to_pylist(), part["output"].cast(pa.binary()).to_pylist())
            yield part.append_column("restored", pa.array(found, pa.string()))

    return made.mapInArrow(run, T.StructType([*made.schema.fields, T.StructField("restored", T.StringType())]))
