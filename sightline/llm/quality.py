"""Text quality by co-training two classifiers that see different views of a document.

The content view reads hashed four-byte pieces of the text. The page view reads
only what describes the page: source, language, size, stored (compressed) size,
line length and the mix of character kinds. Each view is fitted on labelled
documents; then, round after round, each labels the unlabelled documents it is
surest of for the other. Both are calibrated on documents kept out of training,
and the calibrated views are combined into one score.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.arrow_text import grams, slices, sums, text_bytes
from sightline.llm.workers import map_batches

BITS = 17
# Page numbers are cut into so many equally filled bins; attributes are hashed to so many categories.
BINS = 12
CATEGORIES = 64

# Kinds of bytes whose shares describe a page.
KINDS = {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "space": (9, 13, 32),
         "line": (10,), "stop": map(ord, ".,;:?'\"-()"), "other": range(128, 256)}
KIND = np.full(256, len(KINDS), np.uint8)
for _k, _codes in enumerate(KINDS.values()):
    KIND[list(_codes)] = _k


def page_numbers(texts: pa.Array) -> np.ndarray:
    """Per text: log size, stored size per byte, log line length, share of each kind of byte."""
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    kind = KIND[data]
    shares = np.stack([sums((kind == k).astype(np.int64), offsets[:-1], offsets[1:])
                       for k in range(len(KINDS) + 1)], 1)
    packed = np.array([len(zlib.compress(data[a:b], 1)) for a, b in zip(offsets[:-1], offsets[1:])])
    per = np.maximum(size, 1)
    return np.column_stack([np.log1p(size), (packed - 8) / (per + 30), np.log1p(size / (shares[:, 4] + 1)),
                            shares / per[:, None]])


def _logit(p):
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _newton(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = _sigmoid(x @ w)
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        w = w - np.linalg.solve(curve, x.T @ (p - y) + penalty * w)
    return w


class ContentView:
    """Logistic regression on the shares of hashed four-byte pieces, fitted by adaptive gradient steps."""

    SCALE = 30.0

    def __init__(self):
        self.weights, self.bias = np.zeros(1 << BITS, np.float32), 0.0

    @staticmethod
    def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        buckets, n = np.unique(grams(np.frombuffer(text, np.uint8), 4, BITS), return_counts=True)
        return buckets, (ContentView.SCALE * n / max(1, n.sum())).astype(np.float32)

    def fit(self, rows: list, y: np.ndarray, epochs: int = 3, rate: float = 0.3, seed: int = 5) -> None:
        self.__init__()
        seen, rng = np.full(1 << BITS, 1e-4, np.float32), np.random.default_rng(seed)
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                buckets, share = rows[i]
                g = _sigmoid(share @ self.weights[buckets] + self.bias) - y[i]
                step = g * share
                seen[buckets] += step ** 2
                self.weights[buckets] -= rate * step / np.sqrt(seen[buckets])
                self.bias -= 0.05 * g

    def raw(self, rows: list) -> np.ndarray:
        return np.array([share @ self.weights[buckets] + self.bias for buckets, share in rows])

    def raw_texts(self, texts: pa.Array) -> np.ndarray:
        """What ``raw`` gives for the features of each text, for a whole slice at once."""
        data, offsets = text_bytes(texts)
        buckets = grams(data, 4, BITS)
        starts = np.minimum(offsets[:-1], len(buckets))
        ends = np.maximum(starts, offsets[1:] - 3)
        total = sums(self.weights[buckets], starts, ends)
        return self.SCALE * total / np.maximum(ends - starts, 1) + self.bias


class PageView:
    """Logistic regression on binned page numbers and hashed page attributes."""

    def __init__(self, numbers: np.ndarray):
        self.edges = np.quantile(numbers, np.arange(1, BINS) / BINS, axis=0)
        self.weights = np.zeros(numbers.shape[1] * BINS + 2 * CATEGORIES + 1)

    def slots(self, numbers: np.ndarray, attributes: list[list]) -> np.ndarray:
        """Positions of the features that are on, per row."""
        bins = np.stack([np.searchsorted(e, v) for e, v in zip(self.edges.T, numbers.T)], 1)
        hashed = np.stack([[zlib.crc32(repr(v).encode()) % CATEGORIES for v in column] for column in attributes], 1)
        first = numbers.shape[1] * BINS
        return np.column_stack([bins + np.arange(numbers.shape[1]) * BINS,
                                hashed + first + np.arange(2) * CATEGORIES]).astype(int)

    def fit(self, slots: np.ndarray, y: np.ndarray) -> None:
        x = np.zeros((len(slots), len(self.weights) - 1))
        x[np.arange(len(slots))[:, None], slots] = 1
        self.weights = _newton(x, y)

    def raw(self, slots: np.ndarray) -> np.ndarray:
        return self.weights[slots].sum(1) + self.weights[-1]


@dataclass
class QualityModel:
    """Both views, their calibration (slope, intercept) and the weights that combine them."""

    content: ContentView
    page: PageView
    calibration: np.ndarray
    combined: np.ndarray

    def scores(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        views = np.column_stack([content, page]) * self.calibration[:, 0] + self.calibration[:, 1]
        return _sigmoid(np.column_stack([views, np.ones(len(views))]) @ self.combined)


def fit(texts: list[str], attributes: list[list], labels: np.ndarray, rounds: int = 4, sure: float = 0.95,
        per_round: int = 400) -> QualityModel | None:
    """Co-train on ``labels`` of 1 (good), 0 (bad) and NaN (unlabelled).

    Every fourth labelled text is kept for calibration. Returns None when the
    labelled texts do not hold both classes.
    """
    known = np.flatnonzero(~np.isnan(labels))
    held, base = known[3::4], np.setdiff1d(known, known[3::4])
    if len(set(labels[base])) < 2 or len(set(labels[held])) < 2:
        return None
    numbers = np.concatenate([page_numbers(b.column(0)) for b in slices(
        iter(pa.table({"text": pa.array(texts, pa.string())}).to_batches()), "text")])
    rows = [ContentView.features(t.encode()) for t in texts]
    content, page = ContentView(), PageView(numbers)
    slots = page.slots(numbers, attributes)
    given = {"content": dict(zip(base, labels[base])), "page": dict(zip(base, labels[base]))}
    free = np.flatnonzero(np.isnan(labels))
    for r in range(rounds + 1):
        at = np.array(list(given["content"]))
        content.fit([rows[i] for i in at], np.array(list(given["content"].values())))
        at = np.array(list(given["page"]))
        page.fit(slots[at], np.array(list(given["page"].values())))
        if r == rounds or not len(free):
            break
        for teacher, p in (("content", _sigmoid(content.raw([rows[i] for i in free]))),
                           ("page", _sigmoid(page.raw(slots[free])))):
            pupil = given["page" if teacher == "content" else "content"]
            new = [k for k in np.argsort(-np.abs(p - 0.5), kind="stable")
                   if max(p[k], 1 - p[k]) >= sure and free[k] not in pupil][:per_round]
            pupil.update((free[k], float(p[k] > 0.5)) for k in new)
    views = np.column_stack([content.raw([rows[i] for i in held]), page.raw(slots[held])])
    y = labels[held]
    calibration = np.array([_newton(v[:, None], y, 1e-2) for v in views.T])
    combined = _newton(views * calibration[:, 0] + calibration[:, 1], y)
    return QualityModel(content, page, calibration, combined)


def train(docs: DataFrame, labels: DataFrame, labelled: int = 4000, unlabelled: int = 2000,
          max_chars: int = 20_000) -> QualityModel | None:
    """Fit on at most ``labelled`` rows of ``labels`` and ``unlabelled`` other documents.

    Rows are picked by a hash of the id; texts over ``max_chars`` characters
    take no part in training. ``labels`` has doc_id and quality; null qualities
    count as unlabelled.
    """
    pick = F.xxhash64("doc_id", F.lit("quality"))
    known = (labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .select("doc_id", F.col("quality").cast("double"), pick.alias("order"))
             .orderBy("order", "doc_id").limit(labelled))
    free = (docs.select("doc_id", F.lit(None).cast("double").alias("quality"), pick.alias("order"))
            .orderBy(F.desc("order"), "doc_id").limit(unlabelled))
    sample = known.unionByName(free.join(F.broadcast(known.select("doc_id")), "doc_id", "left_anti"))
    rows = (docs.where(F.length("text").between(1, max_chars)).select("doc_id", "text", "source", "lang")
            .join(F.broadcast(sample), "doc_id").toPandas().sort_values(["order", "doc_id"], ignore_index=True)
            .drop_duplicates("doc_id", ignore_index=True))
    return fit(rows["text"].tolist(), [_plain(rows["source"]), _plain(rows["lang"])],
               rows["quality"].to_numpy(float))


def _plain(values) -> list:
    return [v if isinstance(v, str) else None for v in values]


def score(docs: DataFrame, model: QualityModel | None, min_score: float = 0.5) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and ``quality_kept`` (score at least ``min_score``).

    Needs the columns text, source and lang; null counts as a value of its own
    and a null text as empty. Without a model every score is null and every
    document is kept. Result columns replace columns of the same name.
    """
    new = ["quality_score", "quality_kept"]
    kept = [f for f in docs.schema.fields if f.name not in new]
    if model is None:
        return docs.select(*[f"`{f.name}`" for f in kept], F.lit(None).cast("double").alias(new[0]),
                           F.lit(True).alias(new[1]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            slots = model.page.slots(page_numbers(texts), [batch.column(c).to_pylist() for c in ("source", "lang")])
            p = model.scores(model.content.raw_texts(texts), model.page.raw(slots))
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(p), pa.array(p >= min_score)],
                                             [f.name for f in kept] + new)

    return map_batches(docs, run, T.StructType(kept + [T.StructField(new[0], T.DoubleType()),
                                                     T.StructField(new[1], T.BooleanType())]))
