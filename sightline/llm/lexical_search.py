"""Ranked search for the documents that share the most telling terms with a query.

A term is a run of letters and digits; letters beyond ASCII count, and only A to Z
lose their case. The index cuts the documents into segments, each with its own
lists of documents by term. A term's weight is
``floor(1000 ln((2N + 2) / (2df + 1)))``, and it adds
``weight * (10^9 tf div (1000 tf + 20 m))`` to a document's score, where ``m``,
``50 + 50 n N div L``, grows with the document's ``n`` terms.

Search follows MaxScore: terms whose largest impacts together stay below the score
that a query's last result needs can't bring in a document alone, so their lists
are only looked up for documents that other terms brought in. The index also holds
the lists that frequent terms have in common, with the largest sum of both
impacts. Two terms rarely peak in the same document, so bounds made of such pairs
are lower than the sums of single maxima, and more documents are passed over.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.arrow_text import slices, text_bytes
from sightline.llm.storage import stored
from sightline.llm.workers import map_batches, send_package
from sightline.operators.joins import sized_broadcast

# Text of a segment; a longer document is a segment of its own.
SEGMENT_BYTES = 8 << 20
# The most frequent terms, whose pairs are kept.
PAIRED_TERMS = 48
# Queries that are searched for at once.
QUERY_BLOCK = 1000
# One segment in so many is searched first, to learn what score the last result needs.
FIRST_SEGMENTS = 16

TERM_BYTE = np.ones(256, bool)
TERM_BYTE[:0x30] = TERM_BYTE[0x3A:0x41] = TERM_BYTE[0x5B:0x61] = TERM_BYTE[0x7B:0x80] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of all texts in order, and the number of terms of each text."""
    data, offsets = text_bytes(texts)
    inside = np.concatenate([[False], TERM_BYTE[data], [False]])
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    both = inside[edges] & inside[edges + 1]  # a term ends where its text does, though the next text goes on
    begins[edges[both]] = ends[edges[both]] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    bounds = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(LOWER[data[TERM_BYTE[data]]]))
    return terms.dictionary_encode(), np.diff(np.searchsorted(start, offsets))


@dataclass
class LexicalIndex:
    """``segments`` holds a row for each segment and term: ``docs`` (places in the segment) and ``counts``, how
    often each has the term. The row without a term lists all documents, with their ``ids`` and numbers of terms.
    ``frequencies`` holds ``(term, df)``, ``pairs`` the ``joint`` maxima of the terms in ``paired``, row by row of a
    triangle, for each segment."""
    segments: DataFrame
    frequencies: DataFrame
    pairs: DataFrame
    paired: list[str]
    documents: int
    terms: int

    def weight(self, df: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1)))


def _segments(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def gathered(batches):
        held, size = [], 0
        for batch in slices(batches, text_col, SEGMENT_BYTES):
            held.append(batch)
            size += batch.column(text_col).nbytes
            if size >= SEGMENT_BYTES:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def run(batches):
        names = ["segment", "term", "docs", "counts", "ids"]
        for n, table in enumerate(gathered(batches)):
            segment = (TaskContext.get().partitionId() << 32) + n
            ids, texts = (table.column(c).chunk(0) for c in (id_col, text_col))
            terms, sizes = split_terms(texts)
            count = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment]), pa.array([None], pa.string()), pa.array([np.arange(count, dtype=np.int32)]),
                 pa.array([sizes.astype(np.int32)]), pa.ListArray.from_arrays(pa.array([0, count], pa.int32()), ids.cast(pa.int64()))], names)
            if len(terms):
                keys, times = np.unique(terms.indices.to_numpy().astype(np.int64) * count + np.repeat(np.arange(count), sizes),
                                        return_counts=True)
                vocabulary = terms.dictionary
                ends = pa.array(np.searchsorted(keys, np.arange(len(vocabulary) + 1) * count).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(vocabulary), segment)), vocabulary,
                     pa.ListArray.from_arrays(ends, pa.array((keys % count).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
                     pa.nulls(len(vocabulary), pa.list_(pa.int64()))], names)

    rows = docs.select(id_col, text_col).where(F.col(id_col).isNotNull())
    return map_batches(rows, run, "segment long, term string, docs array<int>, counts array<int>, ids array<long>")


class _Segment:
    """The lists of one segment as arrays, with the impact of each entry."""

    def __init__(self, rows: pa.Table, index_documents: int, index_terms: int, weights: dict[str, int]):
        names = rows.column("term").to_pylist()
        whole = names.index(None)
        sizes = np.asarray(rows.column("counts")[whole].values, np.int64)
        self.ids = np.asarray(rows.column("ids")[whole].values)
        spread = 20 * (50 + 50 * sizes * index_documents // max(1, index_terms))
        self.lists = {}
        for i, term in enumerate(names):
            if term is not None:
                docs = np.asarray(rows.column("docs")[i].values)
                times = np.asarray(rows.column("counts")[i].values, np.int64)
                self.lists[term] = docs, weights[term] * (1_000_000_000 * times // (1000 * times + spread[docs]))


def _joint_maxima(paired: list[str], weights: dict[str, int], documents: int, terms: int):
    """For each pair of ``paired`` terms, the largest sum of their impacts in a document that has both; 0 without one."""
    def run(rows: pa.Table) -> pa.Table:
        segment = _Segment(rows, documents, terms, weights)
        impact = np.zeros((len(paired), len(segment.ids)), np.int64)
        for i, term in enumerate(paired):
            if term in segment.lists:
                docs, values = segment.lists[term]
                impact[i, docs] = values
        joint = [np.where((impact[i] > 0) & (impact[i + 1:] > 0), impact[i] + impact[i + 1:], 0).max(1, initial=0)
                 for i in range(len(paired))]
        return pa.table({"segment": rows.column("segment")[:1], "joint": pa.array([np.concatenate([*joint, np.zeros(0, np.int64)])])})
    return run


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LexicalIndex:
    """Index all documents in the cluster's shared folder.

    A null text has no terms. Rows without an id are left out; rows that share one
    are documents of their own.
    """
    segments = stored(_segments(docs, id_col, text_col), "term-lists")
    frequencies = stored(segments.where("term is not null").groupBy("term").agg(F.sum(F.size("docs")).alias("df")), "frequencies")
    documents, terms = segments.where("term is null").agg(
        F.sum(F.size(F.filter("counts", lambda n: n > 0))),
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n))).first()
    index = LexicalIndex(segments, frequencies, segments, [], documents or 0, terms or 0)
    common = frequencies.orderBy(F.desc("df"), "term").limit(PAIRED_TERMS).collect()
    index.paired = [r["term"] for r in common]
    weights = {r["term"]: index.weight(r["df"]) for r in common}
    send_package(docs.sparkSession)
    index.pairs = stored(segments.where(F.col("term").isNull() | F.col("term").isin(index.paired)).groupBy("segment").applyInArrow(
        _joint_maxima(index.paired, weights, index.documents, index.terms), "segment long, joint array<long>"), "term-pairs")
    return index


def lower_bounds(peaks: list[int], joint) -> list[int]:
    """The most that the first 0, 1, 2... terms can add to a score together.

    ``peaks`` are their largest impacts, and ``joint(i, j)`` is the largest sum of two of them in one document, or
    None where it isn't known. Each term may be paired with an earlier one that has no partner yet; the pair that
    lowers the bound most is taken.
    """
    bounds, alone = [0], []
    for i, peak in enumerate(peaks):
        saved, partner = 0, None
        for j in alone:
            both = joint(j, i)
            if both is not None and peaks[j] + peak - max(both, peaks[j], peak) > saved:
                saved, partner = peaks[j] + peak - max(both, peaks[j], peak), j
        if partner is None:
            alone.append(i)
        else:
            alone.remove(partner)
        bounds.append(bounds[-1] + peak - saved)
    return bounds


def _best_documents(segment: _Segment, terms: list[str], known: dict[tuple[str, str], int], least: int, k: int):
    """Places and scores of the ``k`` best documents for ``terms`` that score ``least`` or more."""
    lists = sorted(((int(values.max()), term, docs, values) for term in terms if term in segment.lists
                    for docs, values in [segment.lists[term]]), key=lambda x: x[:2])
    bounds = lower_bounds([x[0] for x in lists], lambda i, j: known.get((lists[i][1], lists[j][1])))
    passive = max(i for i, bound in enumerate(bounds) if bound < least)
    score = np.zeros(len(segment.ids), np.int64)
    for _, _, docs, values in lists[passive:]:
        score[docs] += values
    found = np.flatnonzero(score)
    for i in range(passive, 0, -1):
        found = found[score[found] + bounds[i] >= least]
        _, _, docs, values = lists[i - 1]
        at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
        score[found] += np.where(docs[at] == found, values[at], 0)
    found = found[score[found] >= least]
    return found[np.lexsort([segment.ids[found], -score[found]])[:k]], score


def _search_segment(index: LexicalIndex, queries: dict[int, list[str]], weights: dict[str, int], least: dict[int, int], k: int):
    documents, terms, paired = index.documents, index.terms, index.paired

    def run(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        segment = _Segment(rows, documents, terms, weights)
        joint, known, at = pairs.column("joint")[0].as_py(), {}, 0
        for i, term in enumerate(paired):
            for other in paired[i + 1:]:
                known[term, other] = known[other, term] = joint[at]
                at += 1
        out = [(query, *_best_documents(segment, own, known, least.get(query, 1), k)) for query, own in queries.items()]
        docs = np.concatenate([found for _, found, _ in out])
        return pa.table({"query": np.repeat([q for q, _, _ in out], [len(found) for _, found, _ in out]),
                         "doc": segment.ids[docs], "score": np.concatenate([score[found] for _, found, score in out])})
    return run


def _search_block(index: LexicalIndex, asked: DataFrame, k: int) -> DataFrame:
    """Rows ``(query, doc, score, rank)`` for the ``(query, term)`` rows of one block of queries."""
    queries, weights = defaultdict(list), {}
    for query, term, df in index.frequencies.join(asked, "term").select("query", "term", "df").collect():
        queries[query].append(term)
        weights[term] = index.weight(df)
    if not queries:
        return index.segments.sparkSession.createDataFrame([], "query long, doc long, score long, rank int")
    # The lists of the block's terms; the list of all documents has no term.
    lists = index.segments.join(sized_broadcast(asked.select("term").distinct()), "term", "left_semi").unionByName(index.segments.where("term is null"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")

    def search(rows: DataFrame, pairs: DataFrame, least: dict[int, int]) -> DataFrame:
        found = rows.groupBy("segment").cogroup(pairs.groupBy("segment")).applyInArrow(
            _search_segment(index, queries, weights, least, k), "query long, doc long, score long")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    first = F.pmod(F.xxhash64("segment"), F.lit(FIRST_SEGMENTS)) == 0
    needed = search(lists.where(first), index.pairs.where(first), {}).where(F.col("rank") == k)
    return search(lists, index.pairs, {r["query"]: r["score"] for r in needed.collect()})


def search(index: LexicalIndex, queries: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: ``(id_col, rank, doc_id, score)``.

    ``rank`` counts from 1, ties go to the smaller document id, and documents that
    score 0 are no results. A term counts once for a query. Queries without an id are
    left out, and rows that share an id are one query with the terms of all of them.
    """
    lowered = F.translate(F.col(text_col), CAPITALS, CAPITALS.lower())
    terms = F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))
    asked = stored(queries.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("query"), F.explode(terms).alias("term")).distinct(), "query-terms")
    blocks = math.ceil(asked.select("query").distinct().count() / QUERY_BLOCK) or 1
    own = F.pmod(F.xxhash64("query"), F.lit(blocks))
    found = reduce(DataFrame.union, [_search_block(index, asked.where(own == b), k) for b in range(blocks)])
    return found.select(F.col("query").alias(id_col), "rank", F.col("doc").alias("doc_id"), "score")
