"""Lexical search, hard negatives and shards against plain versions. All rows are made up."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sightline.llm import hard_negatives, lexical_search, queries, sharding

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [(900, None), (901, ""), (902, " .,;\n"), (903, "Ä日本 x\x7fy É"), (None, "wa wb wc"), (904, "wa " * 40_000), (905, "wb"), (905, "wc wc")]


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_terms_equal_the_pattern():
    rng = random.Random(1)
    texts = [t for _, t in ODD] + ["".join(rng.choices("aZ0 _\t.é日𝄞[{@/:`\x7f\x80", k=rng.randint(0, 30))) for _ in range(500)]
    found, sizes = lexical_search.split_terms(pa.array(texts, pa.string()))
    assert found.to_pylist() == [x for t in texts for x in terms(t)]
    assert sizes.tolist() == [len(terms(t)) for t in texts]


def plain_ranking(docs, items, k):
    """Every document's score for every item, as the module defines it."""
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n, size = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // size
            scored.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                                for t in set(terms(text)) if c[t]), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)]
    return sorted(out)


def test_ranked_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_SEGMENTS", 2)
    rng, words = random.Random(2), [f"w{a}{b}" for a in "abcdefgh" for b in "abcdefghijklmnop"]
    often = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, often, k=rng.randint(1, 80))).title()) for i in range(800)]
    docs += [(1000 + i, docs[3][1]) for i in range(40)] + ODD
    items = [(i, " ".join(rng.choices(words, often, k=20))) for i in range(12)] + [(50, docs[3][1]), (51, None), (52, "nowhere"), (53, "wa")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(9)
    index = lexical_search.build_index(table)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search(index, asked, k=15)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items, 15)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 5)
    assert sorted(map(tuple, lexical_search.search(index, asked, k=15).collect())) == plain_ranking(docs, items, 15)
    assert lexical_search.search(index, asked.limit(0)).isEmpty()
    assert lexical_search.search(lexical_search.build_index(table.limit(0)), asked).isEmpty()


def test_bounds_of_pairs_hold_and_are_lower_than_sums():
    rng = np.random.default_rng(3)
    for _ in range(50):
        impact = rng.integers(0, 100, (6, 8)) * (rng.random((6, 8)) < 0.5)
        peaks = impact.max(1).tolist()
        bounds = lexical_search.lower_bounds(peaks, lambda i, j: int((impact[i] + impact[j]).max()))
        assert all(impact[:i].sum(0).max(initial=0) <= bounds[i] <= sum(peaks[:i]) for i in range(7))
        assert bounds == sorted(bounds)
    assert lexical_search.lower_bounds([5, 6], lambda i, j: 7) == [0, 5, 7]


def plain_negatives(rows, is_anchor):
    rows = [(i, np.array(v, object), c) for i, v, c in rows if i is not None and v is not None and c is not None and None not in v]
    out = []
    for a, q, label in rows:
        if is_anchor(a):
            scores = sorted((-int(q @ v), i, c) for i, v, c in rows if i != a and len(v) == len(q))
            for s, p, _ in [x for x in scores if x[2] == label][:5]:
                fits = [(n, i) for n, i, c in scores if c != label and 50 * -s <= 100 * -n <= 95 * -s]
                out += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0, 1])
def test_hard_negatives_equal_all_products(spark, monkeypatch, spread):
    for name, value in (("BLOCK_ROWS", 150), ("BLOCK_ANCHORS", 20), ("BUCKET_ROWS", 20)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 12))
    x = (centres[rng.integers(0, 8, 600)] + 0.3 * rng.normal(size=(600, 12))) * np.exp(spread * rng.normal(size=(600, 1))) * 50
    x[100:110], x[110:115] = x[0], 0  # ties and zero vectors take part
    rows = [(i, v, int(rng.integers(0, 3))) for i, v in enumerate(np.floor(x).astype(int).tolist())]
    rows += [(1000, None, 1), (1001, [1] * 11 + [None], 1), (1010, [1] * 12, None), (None, [1] * 12, 1), (1020, [9, 9], 1), (1021, [9, 8], 1), (1022, [7, 7], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>, label int")
    got = hard_negatives.hard_negatives(table, table.vec_id % 10 == 0)
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 300
    assert hard_negatives.hard_negatives(table.limit(0), table.vec_id % 10 == 0).isEmpty()


def test_shards_match_the_mixture(spark, tmp_path):
    rng = random.Random(5)
    sources = ["big"] * 4000 + ["small"] * 160 + [None] * 80 + [f"one{i}" for i in range(400)]
    rng.shuffle(sources)
    rows = [(i, s, "x") for i, s in enumerate(sources)] + [(None, "big", "y")] * 300 + [(7, "big", "x")] * 3
    table = spark.createDataFrame(rows, "doc_id long, source string, slot string")
    result = sharding.assign_shards(table, 7)
    got = result.collect()
    assert result.columns == ["doc_id", "source", "shard", "slot"]
    assert Counter((r["doc_id"], r["source"]) for r in got) == Counter(r[:2] for r in rows)
    sizes = Counter(r["shard"] for r in got)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sizes[s])) for s in sizes)
    for source, count in Counter(r[1] for r in rows).items():
        share = [sum(r["shard"] == s and r["source"] == source for r in got) for s in range(7)]
        assert source and source.startswith("one") or max(abs(n - count / 7) for n in share) <= 2 + count * 0.01
    lonely = Counter(r["shard"] for r in got if (r["source"] or "").startswith("one"))
    assert min(lonely.values()) > 25  # sources of one row don't crowd together
    named = table.where("doc_id <> 7")  # with ids throughout, their order and number of partitions don't matter
    once, again = (sorted(map(str, sharding.assign_shards(named.repartition(n), 7).collect())) for n in (2, 5))
    assert once == again
    sharding.write_shards(result, str(tmp_path / "shards"), rows_per_file=200)
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 7
    assert sharding.assign_shards(table.limit(0)).isEmpty()


def test_queries_keep_their_columns(spark, tmp_path):
    docs = [(i, f"text {i} wa" if i % 5 else None, "s", "extra") for i in range(40)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, shard string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "text wa 3")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = queries.sharded_documents(spark, str(tmp_path))
    assert rows.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("text_crc32", "bigint"), ("law", "string"), ("shard", "int"),
                           ("slot", "bigint"), ("grown_shard", "int")]
    want = {i: (len(t or "") + 1, zlib.crc32((t or "").encode())) for i, t, *_ in docs}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows.collect()} == want
    ranked = queries.ranked_documents(spark, str(tmp_path))
    assert ranked.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, ranked.collect())) == plain_ranking([d[:2] for d in docs], [(1, "text wa 3")], 50)
