"""Exact token counts of every prefix of a text.

A byte-level BPE encodes each prefix of a word in exactly one way, and the last
token of that encoding is the only vocabulary entry that ends there and stays
apart from the last token before it. Dynamic programming over the prefixes
thus gives each prefix's count as the count where its last token starts, plus
one. The counts are kept as one signed byte a character, the step from the
prefix before, so that truncation and budget questions need no new encoding.

A null text is an empty text with no tokens. Strings of special tokens inside
a text count as the tokenizers library counts them by default.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from dropgrid.llm.common import texts
from dropgrid.llm.words import SHORT, STEM, ByteAlphabet, Units, lengths_by_ending

_BLANK_RUN = re.compile(r"\s{2,}")


class PrefixCounter:
    """Token counts of all prefixes of texts, for a tokenizers file with a byte-level BPE."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.lengths = lengths_by_ending(self.vocabulary)
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.alphabet = ByteAlphabet(self.tokenizer)
        self.stems: dict[str, tuple[list[str], list[int]]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.units = Units(self.unit_steps)

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the two tokens next to each other are encoded as just these two."""
        known = self.apart.get((left, right))
        if known is None:
            known = [t.value for t in self.tokenizer.model.tokenize(left + right)] == [left, right]
            if len(self.apart) < 500_000:
                self.apart[left, right] = known
        return known

    def word_counts(self, word: str) -> list[int]:
        """The count at each prefix of a word written in the byte alphabet; item 0 is the empty prefix."""
        stem = self.stems.get(word[:STEM])
        last, counts = (stem[0].copy(), stem[1].copy()) if stem else ([""], [0])
        vocabulary, apart = self.vocabulary, self.apart
        for end in range(len(counts), len(word) + 1):
            for length in self.lengths.get(word[max(0, end - 3) : end], SHORT):
                start = end - length
                if start < 0:
                    continue
                token = word[start:end]
                if token not in vocabulary:
                    continue
                if start:
                    known = apart.get((last[start], token))
                    if not (self.stay_apart(last[start], token) if known is None else known):
                        continue
                last.append(token)
                counts.append(counts[start] + 1)
                break
            if end == STEM and len(self.stems) < 200_000:
                self.stems[word[:STEM]] = last.copy(), counts.copy()
        return counts

    def unit_counts(self, unit: str) -> list[int]:
        """The count at each prefix of a unit, by character."""
        letters = unit.removeprefix(" ")
        if letters.isascii() and letters.isalpha():  # a single word, and the byte alphabet has the same letters
            return self.word_counts(unit.translate(self.alphabet))
        counts = self.counts_by_word(unit)
        # A prefix that ends within a run of blanks has the whole run so far as one word.
        for run in _BLANK_RUN.finditer(unit):
            start, end = run.span()
            counts[start + 1 : end + 1] = [counts[start] + n for n in self.counts_by_word(run[0])[1:]]
        return counts

    def counts_by_word(self, text: str) -> list[int]:
        """The count at each prefix of a text, by character, if each prefix were split into the words of the whole."""
        counts, base = [0], 0
        for word, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            part, by_byte = text[start:end], self.word_counts(word)
            if part.isascii():
                counts.extend([base + n for n in by_byte[1:]])
            else:
                at = 0
                for character in part:
                    at += len(character.encode())
                    counts.append(base + by_byte[at])
            if part in ("'re", "'ve", "'ll"):  # cut short, the apostrophe is a word of its own
                counts[start + 2] = base + 2
            base += by_byte[-1]
        return counts

    def unit_steps(self, unit: str) -> bytes:
        counts, start = [0], 0
        # A special string is one token once complete; until then it is ordinary text.
        for special in self.special.finditer(unit):
            before = self.unit_counts(unit[start : special.end() - 1])
            complete = before[special.start() - start] + 1
            counts.extend([counts[-1] + n for n in [*before[1:], complete]])
            start = special.end()
        counts.extend([counts[-1] + n for n in self.unit_counts(unit[start:])[1:]])
        return array("b", map(sub, counts[1:], counts)).tobytes()


@cache
def prefix_counter(path: str) -> PrefixCounter:
    """One counter for all tasks of a worker process, so that later tasks find its units known."""
    return PrefixCounter(path)


def prefix_counts(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, steps) per row; `path` is a tokenizers file that every executor can read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                steps = [counter.units.of(text) for text in part["text"].to_pylist()]
                totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["n_bytes"], pa.array(totals, pa.int64()), pa.array(steps, pa.binary())],
                    ["doc_id", "n_bytes", "n_tokens", "steps"],
                )

    sized = texts(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return sized.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, steps binary")


def tokens_before(steps: Column, characters: int) -> Column:
    """The token count of the first `characters` characters."""

    @pandas_udf("long")
    def total(s):
        return s.map(lambda b: int(np.frombuffer(b, np.int8)[:characters].sum(dtype=np.int64)))

    return total(steps)


def longest_within(steps: Column, budget: int) -> Column:
    """The characters of the longest prefix of at most `budget` tokens."""

    @pandas_udf("long")
    def longest(s):
        fits = lambda b: np.flatnonzero(np.cumsum(np.frombuffer(b, np.int8), dtype=np.int64) <= budget)
        return s.map(lambda b: int(max(fits(b), default=-1)) + 1)

    return longest(steps)
