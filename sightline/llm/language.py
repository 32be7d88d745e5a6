"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the average of the embeddings of its hashed three- and four-byte
subwords. Embeddings and softmax are trained together by stochastic gradient
descent in numpy. Probabilities are calibrated on texts kept out of training;
a prediction that is more likely wrong than right is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.llm.arrow_text import grams, sums, text_bytes, with_columns

UNDETERMINED = "und"
BITS = 16
ORDERS = (3, 4)

# Bytes as the model sees them: lower-case letters; everything else in ASCII is a gap between words.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[:128] = 32
FOLD[97:123] = np.arange(97, 123)
FOLD[65:91] = np.arange(97, 123)


@dataclass
class LanguageModel:
    """``table[k, language, bucket]`` holds what a subword of order ``ORDERS[k]`` adds to the language's logit."""

    languages: list[str]
    table: np.ndarray = field(default_factory=lambda: np.zeros((len(ORDERS), 0, 1 << BITS), np.float32))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(0))
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """The average of each text's subwords, seen through the softmax layer."""
        data, offsets = text_bytes(texts)
        codes = FOLD[data]
        total, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for tables, order in zip(self.table, ORDERS):
            buckets = grams(codes, order, BITS)
            starts = np.minimum(offsets[:-1], len(buckets))
            ends = np.maximum(starts, offsets[1:] - order + 1)
            n += ends - starts
            for k, table in enumerate(tables):
                total[:, k] += sums(table[buckets], starts, ends)
        return total / np.maximum(n, 1)[:, None] + self.bias

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability of each language for each text."""
        return _softmax(self.logits(texts) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def has_letters(texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    data, offsets = text_bytes(texts)
    ascii_letter = (FOLD[data] != 32) & (data < 128)
    found = sums(ascii_letter.astype(np.int64), offsets[:-1], offsets[1:]) > 0
    for i in np.flatnonzero(~found & (offsets[1:] > offsets[:-1])):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return found


def fit(texts: list[str], languages: list[str], dims: int = 16, epochs: int = 4, rate: float = 0.5,
        seed: int = 7) -> LanguageModel:
    """Train on labelled texts; every fifth text only calibrates the probabilities.

    Without any text the model knows no language and every prediction is undetermined.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([])
    rng = np.random.default_rng(seed)
    y = np.array([names.index(x) for x in languages])
    seen = []
    for text in texts:
        codes = FOLD[np.frombuffer(text.encode(), np.uint8)]
        buckets, counts = np.unique(np.concatenate([grams(codes, n, BITS) + (k << BITS)
                                                    for k, n in enumerate(ORDERS)]), return_counts=True)
        seen.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)[:, None]))
    emb = rng.normal(0, 0.1, (len(ORDERS) << BITS, dims)).astype(np.float32)
    out = rng.normal(0, 0.1, (dims, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    held = np.arange(len(texts)) % 5 == 4
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(np.flatnonzero(~held)):
            buckets, share = seen[i]
            h = (emb[buckets] * share).sum(0)
            g = _softmax(h @ out + bias)
            g[y[i]] -= 1
            back = out @ g
            out -= step * np.outer(h, g)
            bias -= 0.1 * step * g
            emb[buckets] -= step * len(buckets) ** 0.5 * share * back
    table = np.ascontiguousarray((emb @ out).reshape(len(ORDERS), 1 << BITS, -1).transpose(0, 2, 1))
    model = LanguageModel(names, table, bias)
    if held.any():
        logits = model.logits(pa.array([texts[i] for i in np.flatnonzero(held)]))
        loss = {t: -np.log(_softmax(logits / t)[np.arange(held.sum()), y[held]] + 1e-12).mean()
                for t in np.geomspace(0.05, 20, 40)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def train(docs: DataFrame, rows: int = 4000, max_chars: int = 20_000, text_col: str = "text",
          lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Fit on at most ``rows`` labelled texts of at most ``max_chars`` characters, picked by a hash of the id.

    These two bounds hold only for training; rows without text or language are left out.
    """
    sample = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
              .where(F.length(text_col).between(1, max_chars))
              .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                      F.xxhash64(F.col(id_col), F.lit("language")).alias("order"))
              .orderBy("order", "id").limit(rows))
    picked = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(sample.select("id", "lang", "order")), "id")
              .where(F.length("text").between(1, max_chars)).toPandas()
              .sort_values(["order", "id"]).head(rows))
    return fit(picked["text"].tolist(), picked["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (calibrated probability) and ``lang_accepted``.

    Null texts and texts without letters are ``und`` with score 0 and are not
    accepted. Others get the likeliest learned language and are accepted from
    ``min_score`` on. Result columns replace columns of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        known = has_letters(texts) if model.languages else np.zeros(len(texts), bool)
        names, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if known.any():
            p = model.probabilities(texts)
            names[known] = np.array(model.languages, object)[p.argmax(1)[known]]
            score[known] = p.max(1)[known]
        return [pa.array(names, pa.string()), pa.array(score), pa.array(known & (score >= min_score))]

    return with_columns(docs, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                               T.StructField("lang_accepted", T.BooleanType())], make, text_col)
