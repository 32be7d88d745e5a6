"""Approximate nearest neighbours by inner product, with cross-polytope hashing.

Each table turns unit vectors by fast pseudo-random rotations (sign flips and
Hadamard transforms) and files them under the nearest signed axis; a second
rotation can cut each such bucket further. A query looks into the few buckets
nearest to it in every table, and the vectors found there are ranked by their
exact inner product.

How many axes, tables and probes a table of vectors needs depends on its number of
rows, their width and how they lie. It is measured: a bounded sample of queries is
compared with all rows, and the search takes the layout that meets the fewest rows
while it finds ``min_recall`` of the sample's true neighbours. The more rows there
are, the smaller the share that has to be met.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.storage import stored
from sightline.llm.vectors import matrix, usable_vectors
from sightline.llm.workers import map_batches, send_package

# Rows of a bucket, and queries that look into it, that one task compares.
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 5_000
# Buckets of more rows are compared by matrix products, others pair by pair, so many pairs at once.
LARGE_BUCKET = 200
PAIRS = 100_000
# What a layout is chosen from: axes of the first and the second rotation, tables, and buckets looked into per table.
AXES = [(8, 0), (16, 0), (32, 0), (64, 0), (32, 8), (64, 16), (64, 64), (256, 64), (256, 256)]
TABLES = 16
PROBES = [1, 2, 4, 8, 16, 24, 32, 48, 64, 96, 128]
# Queries and rows that a layout is measured on.
SAMPLE_QUERIES = 200
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Layout:
    """Axes of both rotations (no second one if 0), number of tables, and buckets that a query looks into per table."""

    first: int
    second: int
    tables: int
    probes: int


def hadamard(x: np.ndarray) -> np.ndarray:
    """Normalised fast Hadamard transform of each row; the row length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def turned(x: np.ndarray, rotation: int, seed: int = 11) -> np.ndarray:
    """Each row after one of the pseudo-random rotations, padded to a power of two."""
    width = 1 << max(1, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng = np.random.default_rng([seed, rotation])
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], width))
    return x


def _nearest_axes(x: np.ndarray, axes: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` signed axes nearest to each turned row, nearest first, and how far each falls behind the first."""
    near = np.concatenate([x[:, :axes], -x[:, :axes]], 1)
    if count == 1:
        return near.argmax(1)[:, None], np.zeros((len(x), 1))
    order = np.argsort(-near, axis=1)[:, :count]
    near = np.take_along_axis(near, order, 1)
    return order, (near[:, :1] - near) ** 2


def buckets(one: np.ndarray, two: np.ndarray, first: int, second: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Axes of the first and the second rotation that name the ``count`` nearest buckets of each row, nearest first.

    ``one`` and ``two`` are the rows after both rotations.
    """
    axes, behind = _nearest_axes(one, first, count)
    if not second:
        return axes, np.zeros_like(axes)
    more, also_behind = _nearest_axes(two, second, count)
    # Behind the pair (i, j) lie all pairs of later axes, so that no other pairs can be among the nearest.
    i, j = np.nonzero(np.outer(np.arange(axes.shape[1]) + 1, np.arange(more.shape[1]) + 1) <= count)
    best = np.argsort(behind[:, i] + also_behind[:, j], axis=1, kind="stable")[:, :count]
    return np.take_along_axis(axes, i[best], 1), np.take_along_axis(more, j[best], 1)


def choose_layout(queries: np.ndarray, neighbours: np.ndarray, owner: np.ndarray, rows: np.ndarray,
                  min_recall: float) -> Layout:
    """The layout that meets the fewest of ``rows`` and finds ``min_recall`` of all ``neighbours``.

    All are unit vectors; ``owner`` holds the position of each neighbour's query.
    Some layout always does, as the most probes reach every bucket of a single rotation.
    """
    width = 1 << max(1, queries.shape[1] - 1).bit_length()
    shapes = sorted({(min(a, width), min(b, width)) for a, b in AXES})
    reached = {shape: np.full(len(neighbours), max(PROBES)) for shape in shapes}
    met = dict.fromkeys(shapes, 0.0)
    lowest, best = (np.inf,), None
    for table in range(TABLES):
        q, near, some = ([turned(x, 2 * table), turned(x, 2 * table + 1)] for x in (queries, neighbours, rows))
        for shape in shapes:
            def named(x, count):
                a, b = buckets(*x, *shape, count)
                return a * 2 * max(1, shape[1]) + b
            probed = named(q, max(PROBES))
            hit = probed[owner] == named(near, 1)
            reached[shape] = np.minimum(reached[shape], np.where(hit.any(1), hit.argmax(1), max(PROBES)))
            share = np.bincount(named(some, 1)[:, 0], minlength=probed.max() + 1) / len(rows)
            # A query may have fewer buckets than probes.
            met[shape] = met[shape] + np.pad(share[probed].mean(0).cumsum(), (0, max(PROBES) - probed.shape[1]), "edge")
            for probes in PROBES:
                if (reached[shape] < probes).mean() >= min_recall:
                    cost = met[shape][probes - 1], table, probes
                    if cost < lowest:
                        lowest, best = cost, Layout(*shape, table + 1, probes)
                    break
    return best


def _units(vectors: pa.Array) -> np.ndarray:
    x = matrix(vectors)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1)[:, None]


def _filed(vectors: DataFrame, layout: Layout, probes: int) -> DataFrame:
    """Rows ``(table, axis, cells, id, vector)``: each vector under its nearest buckets of each table.

    Buckets that share the axis of the first rotation are one row, with their axes of the second as ``cells``.
    """
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _units(batch.column("vector"))
            for table in range(layout.tables):
                axis, cell = buckets(turned(unit, 2 * table), turned(unit, 2 * table + 1), layout.first, layout.second, probes)
                row = np.repeat(np.arange(len(unit)), axis.shape[1])
                order = np.lexsort([cell.ravel(), axis.ravel(), row])
                row, axis, cell = row[order], axis.ravel()[order], cell.ravel()[order]
                starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (axis[1:] != axis[:-1])])
                cells = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(row)].astype(np.int32)), pa.array(cell.astype(np.int32)))
                at = pa.array(row[starts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(starts), table, np.int32)), pa.array(axis[starts].astype(np.int32)), cells,
                     batch.column("id").take(at), batch.column("vector").take(at)], ["table", "axis", "cells", "id", "vector"])

    return map_batches(vectors, run, "table int, axis int, cells array<int>, id long, vector array<double>")


def _trimmed(asker: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best entries of each asker, best first, in the order of the askers."""
    order = np.lexsort([ids, -score, asker])
    asker = asker[order]
    best = np.arange(len(asker)) - np.searchsorted(asker, asker) < k
    return asker[best], score[order][best], ids[order][best]


def _candidates(q: np.ndarray, names: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of queries and rows that may be among the ``k`` best of a large bucket."""
    rough = q @ x.T
    rough[names[:, None] == ids] = -np.inf
    last = np.partition(rough, len(x) - min(k, len(x)), axis=1)[:, len(x) - min(k, len(x))]
    # The block product rounds in its own way; what is close to the last place is computed again, always alike.
    return np.nonzero((rough >= (last - 1e-9 * np.maximum(1.0, np.abs(last)))[:, None]) & (rough > -np.inf))


def _nearest_in_bucket(k: int):
    def run(bucket: pa.Table) -> pa.Table:
        queries, rows = bucket.filter(pc.field("asks")), bucket.filter(~pc.field("asks"))
        found = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        names = queries.column("id").to_numpy()
        if queries.num_rows and rows.num_rows:
            q, x, ids = matrix(queries.column("vector")), matrix(rows.column("vector")), rows.column("id").to_numpy()
            cell = rows.column("cells").combine_chunks().flatten().to_numpy()
            order = np.argsort(cell, kind="stable")
            x, ids, cell = x[order], ids[order], cell[order]
            lists = queries.column("cells").combine_chunks()
            asker, asked = np.repeat(np.arange(len(q)), lists.value_lengths()), lists.flatten().to_numpy()
            starts, ends = np.searchsorted(cell, asked), np.searchsorted(cell, asked, "right")

            def add(who: np.ndarray, near: np.ndarray) -> None:
                nonlocal found
                for at in range(0, len(who), PAIRS):
                    i, j = who[at:at + PAIRS], near[at:at + PAIRS]
                    other = names[i] != ids[j]
                    i, j = i[other], j[other]
                    scores = (x[j] * q[i]).sum(1)
                    found = _trimmed(*map(np.concatenate, zip(found, (i, scores, ids[j]))), k)

            large = ends - starts > LARGE_BUCKET
            for start in np.unique(starts[large]):
                who = asker[large & (starts == start)]
                end = np.searchsorted(cell, cell[start], "right")
                for at in range(0, len(who), 256):
                    some = who[at:at + 256]
                    i, j = _candidates(q[some], names[some], x[start:end], ids[start:end], k)
                    add(some[i], j + start)
            # Small buckets are compared together, pair by pair.
            who, first, size = asker[~large], starts[~large], (ends - starts)[~large]
            upto = np.cumsum(size)
            for at in range(0, int(size.sum()), PAIRS):
                pair = np.arange(at, min(at + PAIRS, upto[-1]))
                probe = np.searchsorted(upto, pair, "right")
                add(who[probe], first[probe] + pair - (upto - size)[probe])
        asker, scores, ids = found
        starts = np.flatnonzero(np.r_[True, asker[1:] != asker[:-1]]) if len(asker) else asker
        near = pa.StructArray.from_arrays([pa.array(-scores), pa.array(ids)], ["less", "id"])
        return pa.table({"query": pa.array(names[asker[starts]], pa.int64()),
                         "near": pa.ListArray.from_arrays(pa.array(np.r_[starts, len(asker)].astype(np.int32)), near)})
    return run


def _compared(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Rows ``(query, near)``: the ``k`` best rows for each query among those filed in the buckets it looks into."""
    send_package(rows.sparkSession)

    def blocks(filed: DataFrame, size: int, name: str) -> DataFrame:
        return filed.groupBy("table", "axis").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    # One row per table and axis in use.
    cut = F.broadcast(blocks(rows, BLOCK_ROWS, "row_blocks").join(blocks(queries, BLOCK_QUERIES, "query_blocks"), ["table", "axis"]))

    def placed(filed: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        return (filed.join(cut, ["table", "axis"])
                .withColumn(own, F.pmod(F.xxhash64("id"), own).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("table", "axis", "row_blocks", "query_blocks", "cells", "id", "vector", F.lit(asks).alias("asks")))

    found = (placed(rows, "row_blocks", "query_blocks", False).union(placed(queries, "query_blocks", "row_blocks", True))
             .groupBy("table", "axis", "row_blocks", "query_blocks")
             .applyInArrow(_nearest_in_bucket(k), "query long, near array<struct<less double, id long>>"))
    return _best(found, k)


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query over all entries ``near``, in which a row occurs once per table at most.

    So they are among the first ``k * TABLES`` entries, and only these are compared with each other to drop repeats.
    """
    first = F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k * TABLES)
    return found.groupBy("query").agg(F.slice(F.array_distinct(first), 1, k).alias("near"))


def measured_layout(rows: DataFrame, queries: DataFrame, k: int, min_recall: float) -> Layout:
    """The layout for ``queries`` among ``rows``, both ``(id, vector)``; see ``choose_layout``.

    At most ``SAMPLE_QUERIES`` queries are compared with all rows.
    """
    def sample(of: DataFrame, count: int) -> DataFrame:
        return of.orderBy(F.xxhash64("id", F.lit("layout")), "id").limit(count)

    def whole(of: DataFrame) -> DataFrame:
        return of.select(F.lit(0).alias("table"), F.lit(0).alias("axis"),
                         F.array(F.lit(0)).alias("cells"), "id", "vector")

    some = sample(queries, SAMPLE_QUERIES)
    asked = some.toArrow()
    near = _compared(whole(rows), whole(some), k).select("query", F.explode("near.id").alias("id"))
    found = rows.join(F.broadcast(near), "id").select("query", "vector").toArrow()
    if not found.num_rows:
        return Layout(1, 0, 1, 1)
    place = {name: i for i, name in enumerate(asked.column("id").to_pylist())}
    owner = np.array([place[name] for name in found.column("query").to_pylist()])
    return choose_layout(_units(asked.column("vector")), _units(found.column("vector")), owner,
                         _units(sample(rows, SAMPLE_ROWS).toArrow().column("vector")), min_recall)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, min_recall: float = 0.93,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    Returns ``(query_id, rank, id_col, score)``: rank counts from 1, score is the
    inner product in double precision, ties go to the smaller id, and a row is
    never its own neighbour. Vectors that are null, zero or hold null or
    non-finite components take no part; rows that repeat an id count once.
    ``min_recall`` is the share of true neighbours that a sample of the queries
    has to find. Vectors that hardly differ in angle, or whose lengths vary
    widely, need more of the rows to be searched.
    """
    rows = stored(usable_vectors(vectors, id_col, vector_col), "vectors")
    asked = stored(usable_vectors(queries, id_col, vector_col), "queries")
    layout = measured_layout(rows, asked, k, min_recall)
    found = _compared(stored(_filed(rows, layout, 1), "buckets"), stored(_filed(asked, layout, layout.probes), "probes"), k)
    return (found.select(F.col("query").alias("query_id"), F.posexplode("near").alias("rank", "at"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("at.id").alias(id_col),
                    (-F.col("at.less")).alias("score")))
