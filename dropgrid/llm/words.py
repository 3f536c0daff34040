"""Cutting texts into units that tokenizers treat independently.

Both tokenizer families used here never let a token reach across a single
space between two visible characters. A text is therefore the sequence of its
units, cut in front of each such space, and what is computed for a unit once
can be reused wherever it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: A space next to another blank: these texts need the careful cut, as do those with a space at either end.
_UNEVEN = re.compile(r" (?:(?=\s)|(?<=\s ))")
_CUT = re.compile(r"(?<=\S) (?=\S)")


def cut(text: str) -> list[str]:
    """The units of a text; each but the first has lost the space in front of it."""
    uneven = text[:1] == " " or text[-1:] == " " or _UNEVEN.search(text)
    return _CUT.split(text) if uneven else text.split(" ")


#: Words of Latin letters, and what stands between them without taking part in any of their tokens.
_PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[.,;:!?&$#]+\n?|\n")


def parts(unit: str) -> list[str]:
    """The words and marks of a plain unit, which have tokens of their own; any other unit stays whole."""
    found = _PARTS.findall(unit)
    return found if sum(map(len, found)) == len(unit) and "\n\n" not in unit else [unit]


#: Lengths to try for a token whose last three characters end no longer one.
SHORT = (2, 1)
#: What is known of the first so many characters of a word is reused for all words that begin so.
STEM = 6


def lengths_by_ending(tokens: Iterable[str]) -> dict[str, tuple[int, ...]]:
    """The lengths, longest first, that a token with given last three characters can have."""
    found: dict[str, set[int]] = {}
    for token in tokens:
        if len(token) > 2:
            found.setdefault(token[-3:], set(SHORT)).add(len(token))
    return {ending: tuple(sorted(lengths, reverse=True)) for ending, lengths in found.items()}


class ByteAlphabet(dict):
    """Translates letters and the space to the characters that a byte-level tokenizer writes for their bytes."""

    def __init__(self, tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(word for word, _ in self.split(chr(code)))
        return self[code]


class UnitCache(dict):
    """Results for units, computed at first use and kept for up to `most` short units.

    When the cache is full, further units are computed each time: the common
    ones are in it by then, and memory stays bounded.
    """

    def __init__(self, compute: Callable[[str], bytes], most: int = 1_500_000, longest: int = 64):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, unit: str) -> bytes:
        found = self.compute(unit)
        if len(unit) <= self.longest and len(self) < self.most:
            self[unit] = found
        return found


class Units:
    """Joins the results of a text's units; `compute` gets a unit with its space, or a part of one."""

    def __init__(self, compute: Callable[[str], bytes]):
        self.compute = compute
        self.first = UnitCache(lambda unit: self.by_part(unit, ""), most=300_000)
        self.later = UnitCache(lambda unit: self.by_part(unit, " "))

    def by_part(self, unit: str, space: str) -> bytes:
        """The result of a unit after `space`, with those of its parts reused."""
        head, *rest = parts(unit) or [unit]
        if not rest:
            return self.compute(space + head)
        return (self.later if space else self.first)[head] + b"".join(map(self.first.__getitem__, rest))

    def of(self, text: str) -> bytes:
        """The joined bytes for all units of `text`, none for an empty text."""
        if not text:
            return b""
        head, *rest = cut(text)
        return self.first[head] + b"".join(map(self.later.__getitem__, rest))
