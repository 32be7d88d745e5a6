"""Near-duplicate documents by SimHash and pivot distance tables.

The Hamming distances of every fingerprint to a fixed set of reference
fingerprints (pivots) are computed once. Fingerprints that differ in few bits
have nearly the same distances: all pivot groups but a few agree exactly, which
gives the keys to meet on, and no distance differs by more than the bits do,
which discards most pairs that meet. The exact distance settles the rest.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.arrow_text import with_columns
from sightline.llm.components import connected_components
from sightline.llm.storage import stored
from sightline.llm.workers import map_batches

# The first pivot is any constant; each other one differs from it in two neighbouring bits.
BASE = np.uint64(0x9E3779B97F4A7C15)
PIVOTS = np.concatenate([[BASE], BASE ^ (np.uint64(3) << np.arange(0, 64, 2, dtype=np.uint64))])
# Fingerprints that share a key are compared with so many neighbours; larger groups take the exact way of `_balls`.
NEIGHBOURS = 64


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the XXH64 hashes (seed 42) of all word shingles; zero for a text without words."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) > words else [b" ".join(parts)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    counts = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``simhash``: the 64-bit fingerprint as a signed long."""
    def make(texts):
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return [pa.array(found.view(np.int64))]
    return with_columns(docs, [T.StructField("simhash", T.LongType())], make, text_col)


def pivot_distances(prints: np.ndarray) -> np.ndarray:
    """The distance table: Hamming distance of each fingerprint to each pivot."""
    return np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int16)


def pivot_keys(table: np.ndarray, max_bits: int) -> np.ndarray:
    """Keys of which two fingerprints within ``max_bits`` bits share at least one.

    A pivot's distance less the first pivot's tells how many of its two bits are
    set differently. The pivots fall into ``max_bits + 3`` groups; a differing
    bit changes one group, so some three groups agree in full. Each key stands
    for three groups and what the table says of them.
    """
    turns = (table[:, 1:] - table[:, :1] + 2).astype(np.int64) // 2
    groups = [turns[:, ids] @ 3 ** np.arange(len(ids)) for ids in np.array_split(np.arange(turns.shape[1]), max_bits + 3)]
    keys = []
    for n, three in enumerate(combinations(groups, 3)):
        key = np.full(len(table), n, np.int64)
        for g in three:
            key = key * 3 ** 7 + g
        keys.append(key)
    return np.stack(keys, 1)


def _close_neighbours(max_bits: int):
    """Links between fingerprints that lie near each other in rows sorted by key."""
    def run(batches):
        key, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            fresh = len(key)
            key = np.concatenate([key, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("print").to_numpy().view(np.uint64)])
            table, found = pivot_distances(prints), []
            for gap in range(1, min(NEIGHBOURS, len(key))):
                low = max(0, fresh - gap)
                at = low + np.flatnonzero(key[low:-gap] == key[low + gap:])
                if not len(at):
                    break
                at = at[np.abs(table[at] - table[at + gap]).max(1) <= max_bits]
                at = at[np.bitwise_count(prints[at] ^ prints[at + gap]) <= max_bits]
                found.append(np.stack([prints[at], prints[at + gap]]))
            if found:
                a, b = np.unique(np.concatenate(found, 1), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            key, prints = key[-NEIGHBOURS:], prints[-NEIGHBOURS:]
    return run


def _balls(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links within groups of any size, in linear work.

    Each fingerprint is sent to all values one bit away. Two that are two bits
    apart meet at the values between them, and all that meet are at most two
    bits apart, so one link from each to the first suffices. A value has 64
    neighbours, which bounds every meeting.
    """
    near = F.expr("concat(array(print), transform(sequence(0, 63), i -> print ^ shiftleft(1L, i)))")
    met = (prints.select("print", F.explode(near).alias("centre"))
           .groupBy("centre").agg(F.collect_set("print").alias("all")).where(F.size("all") > 1))
    if max_bits == 1:  # one bit apart: one of the two is the centre
        met = met.where(F.array_contains("all", F.col("centre"))).withColumn("first", F.col("centre"))
    else:
        met = met.withColumn("first", F.array_min("all"))
    return met.select(F.col("first").alias("a"), F.explode("all").alias("b")).where("a <> b")


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of column ``print`` within ``max_bits`` (0 to 2) bits."""
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")

    def keyed(batches):
        for batch in batches:
            prints = batch.column("print").to_numpy().view(np.uint64)
            keys = pivot_keys(pivot_distances(prints), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(prints, keys.shape[1]).view(np.int64)),
                                              pa.array(keys.ravel())], ["print", "key"])

    keys = stored(map_batches(prints, keyed, "print long, key long"), "pivot-keys")
    shared = keys.groupBy("key").count().where("count > 1")
    met = stored(keys.join(shared, "key"), "shared-pivot-keys")
    few = met.where(F.col("count") <= NEIGHBOURS).select("key", "print")
    small = map_batches(few.repartition("key").sortWithinPartitions("key", "print"), _close_neighbours(max_bits),
                        "a long, b long")
    if max_bits == 0:
        return small
    large = met.where(F.col("count") > NEIGHBOURS).select("print").distinct()
    return small.union(_balls(large, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Rows ``(id_col, simhash, component_id)``, one per row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable, the row's own included. Null
    texts and texts without words share the fingerprint zero. Rows with a null
    id are grouped like others but never name a group that has another id.
    """
    prints = stored(with_fingerprints(docs.select(id_col, text_col), shingle_words, text_col)
                    .select(id_col, "simhash"), "fingerprints")
    distinct = stored(prints.groupBy(F.col("simhash").alias("print")).agg(F.min(id_col).alias("first")), "distinct")
    groups = connected_components(link_fingerprints(distinct.select("print"), max_bits), "a", "b")
    root = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        F.col("print").alias("simhash"), "first", F.coalesce("component", "print").alias("root"))
    names = root.groupBy("root").agg(F.min("first").alias("component_id"))
    named = root.join(names, "root").select("simhash", "component_id")
    return prints.join(named, "simhash").select(id_col, "simhash", "component_id")
