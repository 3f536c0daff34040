"""Texts put together from made-up fragments must be encoded as the tokenizer libraries encode them."""

import gc
import os
import random
import time
import weakref

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dropgrid.llm.common import free_kept, kept
from dropgrid.llm.pieces import PieceCodec
from dropgrid.llm.token_counts import PrefixCounter
from dropgrid.llm.token_files import encoder

BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
FRAGMENTS = [
    " ", "  ", "\n", "\n\n", ".\n", "\r\n", "\t", ".", ",", "&&&", "$", "'", "'re", "'s", "_", "1", "23", "a", "The", "word",
    "wordless", "é", "Ünder", "ß", "ª", "×", "日本", "▁", "😀", "<|endoftext|>", "</s>",
]


def mixtures(n: int = 2000) -> list[str]:
    draw = random.Random(3)
    return ["", *("".join(draw.choices(FRAGMENTS, k=draw.randint(1, 14))) for _ in range(n))]


def test_token_ids_and_prefix_counts():
    tokenizer, (kind, units), counter = Tokenizer.from_file(BPE), encoder(BPE, 2), PrefixCounter(BPE)
    length = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    for text in mixtures():
        assert np.frombuffer(units.of(text), kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        counts = np.cumsum(np.frombuffer(counter.units.of(text), np.int8)).tolist()
        assert counts == [length(text[:end]) for end in range(1, len(text) + 1)]


@pytest.mark.parametrize("text", ["x=1;" * 20_000 + "<|endoftext|>" + "日本é" * 20_000, "a\n\n" * 60_000, "<|endoftext|>" * 10_000])
def test_prefix_counts_of_long_units_take_seconds(text):
    counter, tokenizer = PrefixCounter(BPE), Tokenizer.from_file(BPE)
    began = time.monotonic()
    counts = np.cumsum(np.frombuffer(counter.units.of(text), np.int8))
    assert time.monotonic() - began < 20
    for end in (len(text) // 3, 80_005, len(text) - 1, len(text)):
        assert counts[end - 1] == len(tokenizer.encode(text[:end], add_special_tokens=False).ids)


def test_piece_ids():
    model, codec = SentencePieceProcessor(model_file=PIECES), PieceCodec(PIECES)
    for text in mixtures():
        assert codec.encode(text).tolist() == model.encode(text)


def test_a_worker_frees_its_codec_before_it_makes_what_comes_next():
    codec = weakref.ref(kept(("codec",), lambda: PieceCodec(PIECES)))
    assert kept(("codec",), lambda: None) is codec()
    gc.disable()  # as while a broadcast value is read
    try:
        assert kept(("next",), lambda: codec() is None)
    finally:
        gc.enable()
        free_kept()
