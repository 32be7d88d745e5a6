"""Near-duplicate vectors by sorted projection passes.

A pass sorts the vectors by the signs of their products with random directions,
read as one long key; vectors that point the same way come to lie near each
other, and each is compared with a bounded number of rows next to it. Passes use
fresh directions, and the links verified in all of them are joined into groups.
Where vectors crowd together, a pair is rarely next to each other. So passes go on,
twice as many each time, until what they still find shows that hardly a link is
missing. Within a group every vector is then compared with every other, block by block,
so that the links of dense groups are counted in full.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.components import connected_components
from sightline.llm.storage import partition_starts, stored
from sightline.llm.vectors import matrix, usable_vectors
from sightline.llm.workers import map_batches, send_package

# Rows that a vector is compared with on either side of it in a pass.
WINDOW = 50
BLOCK_ROWS = 1000


# Share of the links between groups that may be missing at the end.
MISSED = 1e-4


def passes_needed(rows: int, min_cosine: float) -> int:
    """Passes after which a pair at ``min_cosine`` has been neighbours with probability ``1 - MISSED``, if the vectors
    are spread evenly.

    A pair lies within the window if it agrees in as many leading signs as it
    takes to leave about ``WINDOW`` rows; one sign differs with probability
    angle / pi.
    """
    signs = max(0.0, log(max(1, rows) / WINDOW, 2)) + 1
    near = (1 - np.arccos(min_cosine) / np.pi) ** signs
    return max(2, ceil(log(MISSED) / log(1 - near)))


def _keys(vectors: DataFrame, passes: range, seed: int) -> DataFrame:
    """Rows ``(pass, key, id, label, vector)``: each vector with its sort key in each pass."""
    def run(batches):
        for batch in batches:
            x = matrix(batch.column("vector"))
            for n in passes:
                signs = x @ np.random.default_rng([seed, n]).normal(size=(x.shape[1], 63)) > 0
                key = signs @ (np.int64(1) << np.arange(62, -1, -1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), n, np.int32)), pa.array(key)] +
                                                 [batch.column(c) for c in ("id", "label", "vector")],
                                                 ["pass", "key", "id", "label", "vector"])

    return map_batches(vectors, run, f"pass int, key long, id long, label {vectors.schema['label'].dataType.simpleString()}, "
                                     "vector array<double>")


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` in their order with their position over all partitions as ``place``."""
    def run(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, part, np.int32)), pa.array(np.arange(before, before + n)),
                                              pa.array(np.ones(n, np.int64)), *batch.columns],
                                             ["part", "before", "one", *batch.schema.names])
            before += n

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    placed = stored(map_batches(rows, run, f"part int, before long, one long, {schema}"), "sorted-vectors")
    return (placed.join(F.broadcast(partition_starts(placed, "part", "one")), "part")
            .withColumn("place", F.col("before") + F.col("first")).drop("part", "before", "one", "first"))


def _window_links(min_cosine: float):
    """Links of one block of sorted rows: each row to the first row it is connected with."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        x, label, ids = matrix(rows.column("vector")), rows.column("code").to_numpy(), rows.column("id").to_numpy()
        x = x / np.linalg.norm(x, axis=1)[:, None]
        links = [np.zeros((2, 0), np.int64)]
        for gap in range(1, min(WINDOW + 1, len(x))):
            near = np.flatnonzero((label[:-gap] == label[gap:]) & (np.einsum("ij,ij->i", x[:-gap], x[gap:]) >= min_cosine))
            links.append(np.stack([near, near + gap]))
        a, b = np.concatenate(links, 1)
        root = np.arange(len(x))
        while True:  # every row takes the first row among its own and its partners' roots
            new = root.copy()
            np.minimum.at(new, a, root[b])
            np.minimum.at(new, b, root[a])
            new = new[new]
            if (new == root).all():
                break
            root = new
        joined = np.flatnonzero(root != np.arange(len(x)))
        return pa.table({"a": ids[joined], "b": ids[root[joined]]})
    return run


def _count_links(min_cosine: float):
    """Links of the rows on the left side of a block with those on the right side, weighted by copies."""
    def run(rows: pa.Table) -> pa.Table:
        x, ids = matrix(rows.column("vector")), rows.column("id").to_numpy()
        x = x / np.linalg.norm(x, axis=1)[:, None]
        group, copies = rows.column("component").to_numpy(), rows.column("copies").to_numpy()
        left, right = (np.flatnonzero(rows.column(c).to_numpy(zero_copy_only=False)) for c in ("left", "right"))
        total = np.zeros(len(left), np.int64)
        for start in range(0, len(left), BLOCK_ROWS):
            at = left[start:start + BLOCK_ROWS]
            near = (x[at] @ x[right].T >= min_cosine) & (group[at, None] == group[right]) & (ids[at, None] != ids[right])
            total[start:start + BLOCK_ROWS] = near @ copies[right]
        return pa.table({"id": ids[left], "links": total})
    return run


def _links(copies: DataFrame, passes: range, min_cosine: float, seed: int) -> DataFrame:
    """Links ``(a, b)`` between rows that lie near each other in one of the passes."""
    ordered = _keys(copies.select("id", "label", "vector"), passes, seed)
    ordered = ordered.repartitionByRange("pass", "label", "key", "id").sortWithinPartitions("pass", "label", "key", "id")
    size = 20 * WINDOW
    # A block also gets the first rows of the next one, which its last rows are compared with.
    block = (F.col("place") / size).cast("long")
    blocks = F.when((F.col("place") % size < WINDOW) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))
    return (_numbered(ordered).select(F.explode(blocks).alias("block"), "place", "id", "vector",
                                      F.xxhash64("pass", "label").alias("code"))
            .groupBy("block").applyInArrow(_window_links(min_cosine), "a long, b long"))


def _groups(copies: DataFrame, min_cosine: float, seed: int) -> DataFrame:
    """Rows ``(node, component)`` of all vectors that are linked."""
    done, more = 0, passes_needed(copies.count(), min_cosine)
    groups, joined = None, [0]
    while True:
        links = _links(copies, range(done, done + more), min_cosine, seed)
        if groups is not None:
            links = links.union(groups.select("node", "component"))
        groups = stored(connected_components(links, "a", "b"), "vector-groups")
        joined.append(groups.where("node <> component").count())
        done += more
        more = done
        if len(joined) > 2:
            found, before = joined[-1] - joined[-2], joined[-2] - joined[-3]
            # What is still missing is to what was found as that is to what the passes before had found, or less.
            if found * found <= max(0.5, MISSED * joined[-1]) * max(1, before):
                return groups


def near_duplicate_vectors(rows: DataFrame, min_cosine: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label", seed: int = 3) -> DataFrame:
    """One row per id: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal labels are linked from ``min_cosine`` on. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    id reachable, and ``kept`` marks the row that stands for its group. Rows with
    a null label, and vectors that are null, zero or not finite throughout, link
    with nothing. Rows that repeat an id count once; null ids are left out.
    """
    usable = usable_vectors(rows, id_col, vector_col, F.col(label_col).alias("label")).where("label is not null")
    copies = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    send_package(rows.sparkSession)
    groups = _groups(copies, min_cosine, seed)

    members = copies.join(groups.withColumnRenamed("node", "id"), "id").select("id", "vector", "copies", "component")
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    shared = max(1, groups.count() // BLOCK_ROWS)
    # Small groups share a block; a large one is cut into parts, and each pair of parts is a block of its own.
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    cells = F.when(F.col("parts") == 1, F.array(F.struct(
        F.lit(-1).cast("long").alias("group"), F.pmod(F.xxhash64("component"), F.lit(shared)).alias("i"),
        F.lit(0).cast("long").alias("j"), F.lit(True).alias("left"), F.lit(True).alias("right")))).otherwise(
        F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.when(
            other == F.col("own"), F.array(F.struct(F.col("component").alias("group"), other.alias("i"), other.alias("j"),
                                                    F.lit(True).alias("left"), F.lit(True).alias("right")))).otherwise(F.array(
            F.struct(F.col("component").alias("group"), F.col("own").alias("i"), other.alias("j"),
                     F.lit(True).alias("left"), F.lit(False).alias("right")),
            F.struct(F.col("component").alias("group"), other.alias("i"), F.col("own").alias("j"),
                     F.lit(False).alias("left"), F.lit(True).alias("right")))))))
    counted = (members.join(sizes, "component").withColumn("own", own)
               .select("id", "vector", "copies", "component", F.explode(cells).alias("cell"))
               .select("id", "vector", "copies", "component", "cell.*").groupBy("group", "i", "j")
               .applyInArrow(_count_links(min_cosine), "id long, links long")
               .groupBy("id").agg(F.sum("links").alias("links")))

    found = copies.join(counted, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    linked = usable.join(found, ["label", "vector"]).select(F.col("id").alias("__id"), "n_links", "component_id")
    ids = rows.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    component = F.coalesce("component_id", id_col)
    return ids.join(linked, F.col(id_col) == F.col("__id"), "left").select(
        id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col(id_col) == component).alias("kept"))
