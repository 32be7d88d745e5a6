"""Token ids of whole texts with the tokenizers library, in one pass over a table.

Running text repeats its words, and the library is slow on long texts. Texts are
therefore cut where the tokenizer cuts them in any case, each distinct piece is
encoded once per worker, and the ids of a text are put together from its pieces.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sightline.llm.arrow_text import slices, text_bytes
from sightline.llm.workers import map_batches

# Text encoded at once; distinct pieces are looked up once in it.
SLICE_BYTES = 4 << 20
# When a worker remembers more pieces, it drops those that it met in one slice only.
REMEMBERED = 400_000
# White space beyond ASCII, the separators 1C to 1F, and "<|", which may open a special token: such texts are encoded whole.
UNUSUAL = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|<\|")
UNUSUAL_STARTS = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80", b"<|")

# Words of Latin letters, which have one or two bytes each (00D7 and 00F7 are signs).
PLAIN_WORD = "^ ?[a-zA-Z]+$"
LATIN_WORD = "^ ?[a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u01ff]+$"
LATIN_TRIALS = (" \u00e9t\u00e9", "gr\u00f6\u00dfe", " ma\u00f1ana", "\u0161\u0105\u0171\u0151", " \u00e0\u00ed\u00e1")
# How byte-level models write the bytes beyond ASCII.
BYTE_SIGNS = "".join(chr(290 + b - 128 if 127 < b < 161 else 323 if b == 173 else b) for b in range(256))

SPACE, LETTER, MARK, CONTROL, LATIN_START = np.zeros((5, 256), bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LETTER[65:91] = LETTER[97:123] = True
MARK[33:48] = MARK[58:65] = MARK[91:97] = MARK[123:127] = True
CONTROL[28:32] = True
LATIN_START[0xc3:0xc8] = True
# Two signs, and a capital I with a dot, which lower case splits into a letter and a mark.
NO_LETTER = [0xc397, 0xc3b7, 0xc4b0]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``values[start:end]`` of all ranges, one after another."""
    size = ends - starts
    before = np.cumsum(size) - size
    return values[np.arange(size.sum()) + np.repeat(starts - before, size)]


class PieceEncoder:
    """Encodes texts by their pieces; ids equal those of the tokenizer on the whole text.

    For tokenizers that never join ids across the start of a run of white space,
    between a letter and a following ASCII punctuation mark, nor between a single line
    break and a following letter. ``lower_case`` says that the tokenizer ignores the case of A to Z.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.lower_case = self.whole("A quick Word") == self.whole("a quick word")
        # How the model writes the space before a word, found by trial; None if it can't be asked directly.
        self.space = next((mark for mark in ("\u0120", "") if self._agrees(mark, (" the", "stone", " unforeseeable", "ing"))), None)
        self.words = LATIN_WORD if self.space is not None and self._agrees(self.space, LATIN_TRIALS) else PLAIN_WORD
        self.known = pa.array([], pa.string())
        self.starts, self.ids, self.used = np.zeros(1, np.int64), np.zeros(0, np.int32), np.zeros(0, bool)

    def forget(self) -> None:
        """Drop the pieces that were of use only once."""
        kept = np.flatnonzero(self.used)
        if len(kept) > REMEMBERED // 2:
            kept = kept[:0]
        self.known = self.known.take(pa.array(kept))
        self.ids = _ranges(self.ids, self.starts[kept], self.starts[kept + 1])
        self.starts = np.concatenate([[0], np.cumsum((self.starts[1:] - self.starts[:-1])[kept])])
        self.used = np.zeros(len(kept), bool)

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _agrees(self, space: str, words: tuple[str, ...]) -> bool:
        return self._model_ids(list(words), space) == [self.whole(w) for w in words]

    def _model_ids(self, words: list[str], space: str) -> list[list[int]]:
        """Ids of words from the tokenizer's model alone, which reads each byte as a sign of its own."""
        signs = charmap_decode("\n".join(words).encode(), "strict", BYTE_SIGNS)[0].replace(" ", space).split("\n") if words else []
        tokenize = self.tokenizer.model.tokenize
        return [[t.id for t in tokenize(w)] for w in signs]

    def _encode_pieces(self, pieces: pa.Array) -> list[list[int]]:
        """Ids of each piece. Words go straight to the model, since nothing in them is normalised or cut."""
        if self.space is None:
            return [e.ids for e in self.tokenizer.encode_batch_fast(pieces.to_pylist(), add_special_tokens=False)]
        plain = pc.match_substring_regex(pieces, self.words)
        if self.lower_case and self.words == LATIN_WORD:  # capitals beyond ASCII are left to the tokenizer
            plain = pc.and_(plain, pc.equal(pieces, pc.utf8_lower(pieces)))
        words = iter(self._model_ids(pieces.filter(plain).to_pylist(), self.space))
        others = iter(self.tokenizer.encode_batch_fast(pieces.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False))
        return [next(words) if w else next(others).ids for w in plain.to_pylist()]

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """Where each distinct piece is remembered; new ones are encoded first."""
        if len(self.known) > REMEMBERED:
            self.forget()
        at = pc.index_in(pieces, value_set=self.known)
        numbers, fresh = at.fill_null(0).to_numpy().astype(np.int64), at.is_null().to_numpy(zero_copy_only=False)
        self.used[numbers[~fresh]] = True
        if fresh.any():
            new = pieces.filter(at.is_null())
            sizes, ids = [], [self.ids]
            for start in range(0, len(new), 10_000):  # the library's results are large while they last
                found = self._encode_pieces(new[start:start + 10_000])
                sizes += map(len, found)
                ids.append(np.fromiter(chain.from_iterable(found), np.int32))
            numbers[fresh] = len(self.known) + np.arange(len(new))
            self.known = pa.concat_arrays([self.known, new])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate(ids)
            self.used = np.concatenate([self.used, np.zeros(len(new), bool)])
        return numbers

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, ``end_id`` after each text, and the offsets of each text. Null reads as empty."""
        data, offsets = text_bytes(texts)
        odd = {}
        raw = data.tobytes()
        if any(start in raw for start in UNUSUAL_STARTS) or CONTROL[data].any():
            odd = {i: self.whole(t) for i, t in enumerate(texts.to_pylist()) if t and UNUSUAL.search(t)}
        if self.lower_case:
            data = LOWER[data]
        cut = np.zeros(len(data) + 1, bool)
        if len(data):
            space = SPACE[data]
            letter = LETTER[data]  # the last byte of one
            letter[1:] |= LATIN_START[data[:-1]] & ~np.isin(data[:-1] * np.uint16(256) + data[1:], NO_LETTER)
            cut[1:-1] = (space[1:] & ~space[:-1]) | (MARK[data[1:]] & letter[:-1])
            line = data == 10
            line[1:] &= ~space[:-1]
            cut[1:-1] |= line[:-1] & (LETTER[data[1:]] | LATIN_START[data[1:]])
        cut[offsets] = True
        cuts = np.flatnonzero(cut).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        numbers = self._numbers(pieces.dictionary)
        at = numbers[pieces.indices.to_numpy()] if len(cuts) > 1 else np.zeros(0, np.int64)
        ids = _ranges(self.ids, self.starts[at], self.starts[at + 1])
        before = np.concatenate([[0], np.cumsum(self.starts[at + 1] - self.starts[at])])
        ends = before[np.searchsorted(cuts, offsets)]
        if odd:
            parts = [odd.get(i, ids[ends[i]:ends[i + 1]]) for i in range(len(texts))]
            ids = np.concatenate([np.asarray(p, np.int32) for p in parts])
            ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Rows ``(part, before, doc_id, n_tokens, ids)`` in the order of ``docs``.

    ``part`` is the partition, ``before`` the number of ids before the row in
    it. ``tokenizer`` is a file that every executor can read. A null text is
    empty and gives the end id alone.
    """
    def run(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, text_col, SLICE_BYTES):
            ids, ends = _encoder(tokenizer).encode(batch.column(text_col), end_id)
            n = len(ends) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, part, np.int32)), pa.array(before + ends[:-1]), batch.column(id_col),
                 pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                ["part", "before", id_col, "n_tokens", "ids"])
            before += int(ends[-1])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        docs.select(id_col, text_col), run, f"part int, before long, `{id_col}` {kind}, n_tokens long, ids array<int>")
