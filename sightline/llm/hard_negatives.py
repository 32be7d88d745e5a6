"""Hard negatives: rows of another label that come close to an anchor, but not too close.

Each anchor first finds its nearest rows of the same label, its positives, and then
for every positive the nearest rows of other labels whose inner product lies in a
range below the positive's. Both searches prune by coordinates. Rows are sorted by
length into buckets, and a bucket holds a sorted list of the unit vectors' values
for every coordinate. What an inner product must reach gives, by the lengths, the
least cosine, and with it the range of values that a row may have in each
coordinate. Rows within the ranges of the coordinates in which the anchor is
largest are candidates, and only their inner products are computed. The best rows
found so far raise what is needed, until whole buckets are too short for it.

Rows and anchors are cut into blocks, and each task compares one block of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.storage import stored
from sightline.llm.workers import send_package
from sightline.operators.joins import sized_broadcast

# Rows and anchors that one task compares, and rows in a bucket of similar length.
BLOCK_ROWS = 2500
BLOCK_ANCHORS = 2500
BUCKET_ROWS = 500
# Coordinates of an anchor that rows are pruned by.
FOCUS = 6
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def whole_numbers(vector: Column, scale: int) -> Column:
    """A vector's components times ``scale``, rounded down; null if the vector or one of them is null or not finite."""
    exact = F.transform(vector.cast("array<double>"), lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x))
    return F.when(F.forall(exact, lambda x: x.isNotNull()), F.transform(exact, lambda x: F.floor(x * scale).cast("long")))


class _Bucket:
    """Rows of similar length with a sorted list of unit values for each coordinate."""

    def __init__(self, x: np.ndarray, length: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.x, self.ids, self.labels = x, ids, labels
        self.longest, self.shortest = float(length.max()), float(length.min())
        self.unit = x / np.maximum(length, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.lists = np.take_along_axis(self.unit, self.order, 0)
        self.exact = x.astype(float) if self.longest < 2.0 ** 26 else x  # sums below 2 ** 53 are exact in doubles

    def candidates(self, unit: np.ndarray, focus: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Rows whose inner product with an anchor can reach ``least``."""
        reach = length * (self.longest if least > 0 else self.shortest)
        if least > reach * (1 + 1e-12) and least > 0:
            return np.zeros(0, np.int64)
        if not reach or least <= -reach:
            return slice(None)
        turn, own = np.arccos(min(1.0, least / reach)), np.arccos(np.clip(unit[focus], -1, 1))
        low = np.cos(np.minimum(np.pi, own + turn)) - 1e-7
        high = np.cos(np.maximum(0, own - turn)) + 1e-7
        begin = [np.searchsorted(self.lists[:, f], a) for f, a in zip(focus, low)]
        end = [np.searchsorted(self.lists[:, f], b, "right") for f, b in zip(focus, high)]
        size = np.subtract(end, begin)
        narrow = np.argsort(size)
        if size[narrow[0]] > 0.8 * len(self.x):  # the lists would hardly leave anything out
            return slice(None)
        first = narrow[0]
        found = self.order[begin[first]:end[first], focus[first]]
        for f in narrow[1:]:
            value = self.unit[found, focus[f]]
            found = found[(value >= low[f]) & (value <= high[f])]
        return found


def _search(k: int, other_label: bool):
    """For each anchor and each range it asks for, the ``k`` largest inner products in the range."""
    def run(rows: pa.Table, asks: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and asks.num_rows:
            def matrix(table):
                return table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

            x, ids, labels = matrix(rows), rows.column("id").to_numpy(), rows.column("label").to_numpy()
            length = np.sqrt((x.astype(float) ** 2).sum(1))
            order = np.argsort(-length)
            buckets = [_Bucket(x[at], length[at], ids[at], labels[at])
                       for at in np.split(order, range(BUCKET_ROWS, len(order), BUCKET_ROWS))]
            for q, anchor, label, ranges in zip(matrix(asks), asks.column("id").to_pylist(), asks.column("label").to_pylist(),
                                                asks.column("ranges").to_pylist()):
                size = float(np.sqrt((q.astype(float) ** 2).sum()))
                unit, exact = q / max(size, 1e-300), q.astype(float) if size < 2.0 ** 26 else q
                focus = np.argsort(-np.abs(unit))[:FOCUS]
                best = [(r["low"], np.zeros(0, np.int64), np.zeros(0, np.int64)) for r in ranges]
                for bucket in buckets:
                    at = bucket.candidates(unit, focus, size, float(min(b[0] for b in best)))
                    fits = (bucket.labels[at] != label) if other_label else (bucket.ids[at] != anchor)
                    same_kind = bucket.exact.dtype == exact.dtype
                    score = (bucket.exact[at] @ exact if same_kind else bucket.x[at] @ q).astype(np.int64)
                    for i, r in enumerate(ranges):
                        low, scores, names = best[i]
                        good = np.flatnonzero(fits & (score >= low) & (score <= r["high"]))
                        if len(good):
                            scores, names = np.concatenate([scores, score[good]]), np.concatenate([names, bucket.ids[at][good]])
                            top = np.lexsort([names, -scores])[:k]
                            scores, names = scores[top], names[top]
                            best[i] = (int(scores[-1]) if len(top) == k else low), scores, names
                out += [(anchor, r["of"], int(n), int(s)) for r, (_, scores, names) in zip(ranges, best) for s, n in zip(scores, names)]
        return pa.table({c: pa.array([o[i] for o in out], pa.int64()) for i, c in enumerate(("anchor", "of", "id", "score"))})
    return run


def _best(rows: DataFrame, asks: DataFrame, by: list[str], k: int, other_label: bool) -> DataFrame:
    """Compare all rows and anchors that agree in ``by``, block by block, and rank the ``k`` best of each range."""
    sizes = rows.groupBy(by).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts")).join(
        asks.groupBy(by).agg(F.ceil(F.count("*") / BLOCK_ANCHORS).alias("chunks")), by)
    sizes = sized_broadcast(sizes)

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    keys = [F.col(c).alias(f"by_{c}") for c in by]
    held = rows.join(sizes, by).select(*keys, own("parts").alias("part"), every("chunks").alias("chunk"), "id", "label", "vector")
    # Both sides come from one table; columns named anew keep them apart.
    asked = asks.join(sizes, by).select(*keys, every("parts").alias("part"), own("chunks").alias("chunk"),
                                        *[F.col(c).alias(c) for c in ("id", "label", "vector", "ranges")])
    cell = [f"by_{c}" for c in by] + ["part", "chunk"]
    found = held.groupBy(cell).cogroup(asked.groupBy(cell)).applyInArrow(
        _search(k, other_label), "anchor long, of long, id long, score long")
    order = Window.partitionBy("anchor", "of").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _percent(value: Column, percent: int) -> Column:
    """``percent`` hundredths of a whole number, rounded down."""
    share = value * percent
    return ((share - F.pmod(share, F.lit(100))) / 100).cast("long")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Rows ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vector_col`` holds whole numbers (see ``whole_numbers``), and scores are exact
    inner products, which must fit in 64 bits. An anchor's positives are its nearest
    ``positives`` other rows of the same label. For each, the nearest ``negatives``
    rows of other labels follow that score from ``low`` to ``high`` percent of the
    positive's score. Larger scores come first, then smaller ids. Rows with a null
    id, label, vector or component take no part; of rows that share an id, the one
    with the smallest label and vector counts. Vectors of different widths are never
    compared.
    """
    usable = rows.select(F.col(id_col).alias("id"), F.xxhash64(label_col).alias("label"), F.col(vector_col).cast("array<long>").alias("vector"),
                         F.col(label_col).isNotNull().alias("labelled"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    usable = usable.where("id is not null and labelled and vector is not null and forall(vector, x -> x is not null)")
    base = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row"))
                  .select("id", "row.*", F.size("row.vector").alias("width")), "labelled-vectors")
    send_package(rows.sparkSession)
    anchors = base.where("asks").drop("asks")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("of"), F.lit(LEAST).alias("low"), F.lit(MOST).alias("high")))
    near = stored(_best(base, anchors.withColumn("ranges", whole), ["width", "label"], positives, False).select(
        F.col("anchor").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # A share of the score that is not whole counts from the next whole number on.
    ranges = near.select("id", F.struct(F.col("positive_id").alias("of"), (-_percent(-F.col("positive_score"), low)).alias("low"),
                                        _percent(F.col("positive_score"), high).alias("high")).alias("range"))
    asks = anchors.join(ranges.where("range.low <= range.high").groupBy("id").agg(F.collect_list("range").alias("ranges")), "id")
    found = _best(base, stored(asks, "negative-ranges"), ["width"], negatives, True)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("of").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                        F.col("score").alias("negative_score")).join(
        near.withColumnRenamed("id", "anchor_id"), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
