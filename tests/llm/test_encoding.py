"""Ids of whole texts put together from pieces. All texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from sightline.llm.encoding import PieceEncoder
from tests.llm.test_operators import tokenizer

SIGNS = [*"ab TZ.,'!?-<>|= \t09éÉ×÷ßñİı€—“…日̸́", "\r", "\n", "\n\n", "  ", "'s", "'LL", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    rng, encoder = random.Random(5), PieceEncoder(tokenizer(name))
    texts = ["".join(rng.choices(SIGNS, k=rng.randrange(40))) for _ in range(5000)] + [None]
    ids, ends = encoder.encode(pa.array(texts), 1)
    for i, text in enumerate(texts):
        assert list(ids[ends[i]:ends[i + 1]]) == encoder.whole(text or "") + [1], repr(text)


def test_a_word_is_encoded_once_whatever_mark_follows():
    encoder = PieceEncoder(tokenizer("byte_bpe_50k.json"))
    encoder.encode(pa.array(["mañana mañana. mañana! mañana? mañana; mañana\nmañana"]), 1)
    assert sorted(encoder.known.to_pylist()) == ["\n", " mañana", "!", ".", ";", "?", "mañana"]
