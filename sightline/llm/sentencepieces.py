"""SentencePiece encoding and decoding, with giant documents split over tasks.

A long text is cut into chunks. Where no piece of the vocabulary can span a cut,
the chunks are independent. Elsewhere a piece may reach over the cut, by up to
the length of the longest piece; how far it reaches is the state at the cut.
Each chunk then gives a transfer matrix: for every state at its left and at its
right end, the weight of the way between them, 0 if the tokenizer itself takes it
and minus infinity if not. Max-plus products join the matrices of neighbours, in
any grouping, into prefixes and suffixes of the document. They leave one state at
every cut, and with it each chunk is encoded on its own.

The weights rest on a property of byte-pair encoding: a sequence of pieces is the
tokenizer's own if and only if every two neighbours are, taken by themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.arrow_text import slices
from sightline.llm.storage import stored
from sightline.llm.workers import map_batches

CHUNK_CHARS = 20_000


class Pieces:
    """A byte-pair SentencePiece model that reads any part of a text as it stands.

    The text of a document is taken with the space that the model puts in front.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        if model.trainer_spec.model_type != model.trainer_spec.BPE or model.normalizer_spec.name != "identity":
            raise ValueError("needs a byte-pair model without normalisation")
        self.prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        model.normalizer_spec.add_dummy_prefix = False
        self.model = SentencePieceProcessor(model_proto=model.SerializeToString())
        words = [p.piece.replace("▁", " ") for p in model.pieces if p.type == p.NORMAL]
        self.reach = max(map(len, words))
        self.joined = {w[i:i + 2] for w in words for i in range(len(w) - 1)}

    def encode(self, parts: list[str]) -> list[list[int]]:
        return self.model.encode(parts, num_threads=1)

    def states(self, text: str, cut: int) -> list[int]:
        """Where a piece can begin at or after ``cut``: one place if pieces always part there, else any in reach."""
        near = range(cut, min(cut + self.reach, len(text)))
        return next(([i] for i in near if text[i - 1:i + 1] not in self.joined), list(near))

    @lru_cache(maxsize=100_000)
    def agree(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are when they meet."""
        return self.model.encode(self.model.decode([left]) + self.model.decode([right])) == [left, right]


@lru_cache(maxsize=1)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


@dataclass
class Transfer:
    """Max-plus matrix between the states at two cuts, with the pieces at both ends of each way."""

    weight: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @staticmethod
    def of(pieces: Pieces, text: str, begins: list[int], ends: list[int]) -> Transfer:
        ways = pieces.encode([text[a:b] for a in begins for b in ends])
        shape = len(begins), len(ends)
        return Transfer(np.array([0.0 if w else -np.inf for w in ways]).reshape(shape),
                        np.array([w[0] if w else -1 for w in ways]).reshape(shape),
                        np.array([w[-1] if w else -1 for w in ways]).reshape(shape))

    def then(self, other: Transfer, pieces: Pieces) -> Transfer:
        """The max-plus product; pieces that meet at the cut must agree."""
        total = self.weight[:, :, None] + other.weight
        for i, k, j in np.argwhere(total > -np.inf):
            if not pieces.agree(int(self.last[i, k]), int(other.first[k, j])):
                total[i, k, j] = -np.inf
        best = total.argmax(1)
        i, j = np.indices(best.shape)
        return Transfer(total.max(1), self.first[i, best], other.last[best, j])


def settle(steps: list[Transfer], pieces: Pieces) -> list[int] | None:
    """For each cut between ``steps``, a state on the tokenizer's own way; None if there is no such way.

    Several states of a cut can lie on the way, which is one and the same for all of them.
    """
    before, after = [steps[0]], [steps[-1]]
    for step in steps[1:-1]:
        before.append(before[-1].then(step, pieces))
    for step in reversed(steps[1:-1]):
        after.append(step.then(after[-1], pieces))
    found = []
    for left, right in zip(before, reversed(after)):
        fit = [k for k in range(left.weight.shape[1]) if left.weight[0, k] + right.weight[k, 0] == 0
               and pieces.agree(int(left.last[0, k]), int(right.first[k, 0]))]
        if not fit:
            return None
        found.append(fit[0])
    return found


def cut_text(pieces: Pieces, text: str, size: int) -> list[tuple[int, list[int], list[int]]]:
    """Chunks of about ``size`` characters as ``(run, begins, ends)``: the states at both ends.

    Chunks of a run hang together by cuts with several states.
    """
    cuts = [[0], *(pieces.states(text, c) for c in range(size, len(text) - pieces.reach, size)), [len(text)]]
    run, chunks = 0, []
    for begins, ends in zip(cuts, cuts[1:]):
        run += len(begins) == 1
        chunks.append((run, begins, ends))
    return chunks


CHUNKS = "row long, chunk int, run int, text string, begins array<int>, ends array<int>"


def _chunks(texts: DataFrame, model: str, size: int) -> DataFrame:
    """The chunks of each text, with states counted from the chunk's first character."""
    def run(batches):
        for batch in slices(batches, "text"):
            pieces, rows = _pieces(model), []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
                text = pieces.prefix + text.replace("▁", " ")
                for n, (part, begins, ends) in enumerate(cut_text(pieces, text, size)):
                    first = begins[0]
                    rows.append((row, n, part, text[first:ends[-1]], [b - first for b in begins], [e - first for e in ends]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())))],
                ["row", "chunk", "run", "text", "begins", "ends"])
    return map_batches(texts, run, CHUNKS)


def _ways(model: str):
    """The transfer matrix of each chunk, flattened."""
    def run(batches):
        for batch in batches:
            for chunk in batch.to_pylist():
                step = Transfer.of(_pieces(model), chunk["text"], chunk["begins"], chunk["ends"])
                yield pa.RecordBatch.from_pylist([{
                    "row": chunk["row"], "run": chunk["run"], "chunk": chunk["chunk"], "begins": chunk["begins"],
                    "ends": chunk["ends"], "weight": step.weight.ravel().tolist(), "first": step.first.ravel().tolist(),
                    "last": step.last.ravel().tolist()}], WAYS)
    return run


WAYS = pa.schema([("row", pa.int64()), ("run", pa.int32()), ("chunk", pa.int32()), ("begins", pa.list_(pa.int32())),
                  ("ends", pa.list_(pa.int32())), ("weight", pa.list_(pa.float64())), ("first", pa.list_(pa.int64())),
                  ("last", pa.list_(pa.int64()))])


def _settled(model: str):
    """Begin and end of each chunk of one run, or nothing if the run has to stay whole."""
    def run(chunks: pa.Table) -> pa.Table:
        rows = sorted(chunks.to_pylist(), key=lambda c: c["chunk"])
        shapes = [(len(c["begins"]), len(c["ends"])) for c in rows]
        steps = [Transfer(*(np.array(c[k]).reshape(shape) for k in ("weight", "first", "last")))
                 for c, shape in zip(rows, shapes)]
        at = settle(steps, _pieces(model))
        at = [] if at is None else [0, *at, 0]
        return pa.table({"row": pa.array([c["row"] for c in rows[:len(at)]], pa.int64()),
                         "chunk": pa.array([c["chunk"] for c in rows[:len(at)]], pa.int32()),
                         "begin": pa.array([c["begins"][i] for c, i in zip(rows, at)], pa.int32()),
                         "end": pa.array([c["ends"][i] for c, i in zip(rows, at[1:])], pa.int32())})
    return run


def _encode_giants(texts: DataFrame, model: str, size: int) -> DataFrame:
    """Rows ``(row, ids)`` for long texts ``(row, text)``, chunk by chunk."""
    chunks = stored(_chunks(texts, model, size), "chunks")
    certain = (F.size("begins") == 1) & (F.size("ends") == 1)
    open_chunks = chunks.where(~certain)
    bounds = (map_batches(open_chunks.repartition("row", "chunk"), _ways(model),
                          "row long, run int, chunk int, begins array<int>, ends array<int>, weight array<double>, "
                          "first array<long>, last array<long>")
              .groupBy("row", "run").applyInArrow(_settled(model), "row long, chunk int, begin int, end int"))
    bounds = stored(bounds, "chunk-bounds")
    cut = F.substring("text", F.col("begin") + 1, F.col("end") - F.col("begin"))
    # A run without a way through its cuts is put together again and encoded at once.
    left = open_chunks.join(bounds, ["row", "chunk"], "left_anti")
    upto = F.when(F.size("ends") == 1, F.length("text")).otherwise(F.get("ends", F.lit(0)))
    whole = left.groupBy("row", "run").agg(F.array_sort(F.collect_list(F.struct(
        "chunk", F.substring("text", F.lit(1), upto).alias("text")))).alias("parts")).select(
        "row", F.col("parts")[0]["chunk"].alias("chunk"), F.array_join("parts.text", "").alias("text"))
    parts = (chunks.where(certain).select("row", "chunk", "text")
             .union(open_chunks.join(bounds, ["row", "chunk"]).select("row", "chunk", cut.alias("text"))).union(whole))

    def run(batches):
        for batch in slices(batches, "text"):
            ids = _pieces(model).encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("chunk"), pa.array(ids, pa.list_(pa.int32()))],
                                             ["row", "chunk", "ids"])

    encoded = map_batches(parts.repartition("row", "chunk"), run, "row long, chunk int, ids array<int>")
    return encoded.groupBy("row").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda c: c["ids"])).alias("ids"))


def encode(docs: DataFrame, model: str, chunk_chars: int = CHUNK_CHARS, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, ids)``, one per row of ``docs``: the ids that the model file gives for the whole text.

    Texts over ``chunk_chars`` characters are encoded in parallel chunks, others
    in one. A null or empty text has no ids. ``model`` is a file that every
    executor can read.
    """
    texts = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text"))
    long = F.length("text") > chunk_chars
    giants = stored(texts.where(long).withColumn("row", F.monotonically_increasing_id()), "long-texts")

    def run(batches):
        for batch in slices(batches, "text"):
            pieces = _pieces(model)
            ids = pieces.encode([t and pieces.prefix + t for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(ids, pa.list_(pa.int32()))], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    short = map_batches(texts.where(~long), run, f"`{id_col}` {kind}, ids array<int>")
    return short.union(giants.select(id_col, "row").join(_encode_giants(giants.select("row", "text"), model, chunk_chars), "row")
                       .select(id_col, "ids"))


def decode(tokens: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with the text of each list of ids in ``text_col`` (replaced if there); null ids give a null text.

    The model writes a space as U+2581, so that character comes back as a space.
    """
    kept = [f for f in tokens.schema.fields if f.name != text_col]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part, pieces = batch.slice(start, 200), _pieces(model)
                texts = [None if ids is None else pieces.model.decode(ids).removeprefix(pieces.prefix)
                         for ids in part.column(ids_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [pa.array(texts, pa.string())],
                                                 [f.name for f in kept] + [text_col])

    return map_batches(tokens, run, T.StructType(kept + [T.StructField(text_col, T.StringType())]))
