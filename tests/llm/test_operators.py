"""Training-data operators against brute force, exact round trips and held-out accuracy. All rows are made up."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from sightline.llm import (
    language, licenses, line_dedup, neighbours, packing, quality, sentencepieces, simhash, token_files, vector_dedup,
)
from sightline.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, deleted_lines string"
ODD = [(1, None, None, None, "x"), (2, "", "en", "a", None), (3, " \n ", None, "a", None), (4, "3 + 4 = 7", "en", None, None),
       (5, "Same text here.", "en", "a", None), (6, "Same text here.", "en", "a", None), (6, "Same text here.", "en", "a", None),
       (None, "No id at all.", "en", "a", None), (7, "long " * 30_000, "en", "a", None), (8, "ÄÖ ß <|endoftext|> \x1c.", "de", "b", None)]


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def groups(nodes, linked) -> dict:
    """Smallest node reachable from each node, by plain propagation."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(3, 3), (5, None), (61, 60), (60, 61)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    real = [(a, b) for a, b in edges if b is not None and a != b]
    assert got == groups({n for e in real for n in e}, real)


def test_language_on_held_out_texts(spark):
    rng, words = random.Random(1), {"en": "the and ing tion with that", "de": "der und ung sch ein nicht", "es": "el que ción los una por"}
    rows = [(i, " ".join(rng.choices(words[x].split(), k=40)), x) for i in range(300) for x in [rng.choice(list(words))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 200"))
    assert language.identify(docs.where("doc_id >= 200"), model).where("lang_pred <> lang or not lang_accepted").isEmpty()
    odd = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(ODD, DOCS), model).collect()}
    assert [odd[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["und"] * 4 and odd[4]["score"] == 0 and not odd[4]["lang_accepted"]
    assert odd[7]["lang_pred"] in words
    nothing = language.identify(docs, language.train(docs.limit(0)))
    assert nothing.where("lang_pred <> 'und'").isEmpty() and nothing.count() == 300


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    good = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(60))
    bad = lambda: "### ".join(["buy"] * 60)
    rows = [(i, (good if i % 3 else bad)(), "en", f"s{i % 5}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 3 > 0) quality")
    model = quality.train(docs, labels)
    scored = quality.score(docs.where("doc_id >= 300"), model)
    assert scored.where("quality_kept <> (doc_id % 3 > 0)").count() <= 3
    odd = spark.createDataFrame(ODD, DOCS)
    assert quality.score(odd, model).count() == len(ODD)
    assert quality.score(odd, quality.train(odd, labels.limit(0))).where("quality_kept").count() == len(ODD)


def test_line_dedup_equals_plain_search(spark):
    rng, pool = random.Random(3), [f"line {i} has some words" for i in range(30)]
    texts = [(i, "\n".join(rng.choices(pool[:10] if i % 2 else pool, k=rng.randint(1, 25)))) for i in range(60)]
    passage = "\n".join(pool[20:28])
    texts += [(100, "a start\n" + passage), (101, passage + "\nan end"), (102, "x\n" + passage + "\n\ny")]
    # The last line of the copy is reached by no run of 20 words that begins inside the copy and ends early.
    long, short = " ".join(f"u{i}" for i in range(24)), " ".join(f"v{i}" for i in range(16))
    texts += [(200, f"{long}\n{short}"), (201, f"before\n{long}\n\n{short}\nafter")]
    seen, want = set(), {}
    for i, text in sorted(texts):
        lines, gone = text.split("\n"), set()
        full = [k for k, x in enumerate(lines) if x.strip()]
        for s in range(len(full)):
            for e in range(s, len(full)):
                if sum(len(lines[k].split()) for k in full[s:e + 1]) >= 20:
                    run = tuple(lines[k].strip() for k in full[s:e + 1])
                    gone |= set(range(full[s], full[e] + 1)) if run in seen else set()
                    seen.add(run)
        gone |= {k for k, x in enumerate(lines) if not x.strip() and max((n for n in full if n < k), default=-1) in gone
                 and min((n for n in full if n > k), default=-1) in gone}
        want[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs, min_words=20).collect()}
    assert got == want and got[101] == "an end" and got[201] == "before\nafter"
    odd = line_dedup.drop_repeated_lines(spark.createDataFrame(ODD, DOCS))
    assert odd.count() == len(ODD) and odd.where("deleted_lines > 0").isEmpty()


def test_near_duplicates_equal_all_pairs(spark):
    rng, docs = random.Random(4), []
    for i in range(40):
        base = ["".join(rng.choices("abcdef", k=4)) for _ in range(150)]
        for j in range(4):
            docs.append((len(docs), " ".join(base[:-1] + [f"Z{j}"])))
    docs += [(1000, None), (1001, " \t "), (1002, docs[0][1].upper().lower()), (1003, "two words")]
    prints = {i: simhash.fingerprint(t, 3) for i, t in docs}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    got = simhash.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == groups(prints, near) and len(near) > 20
    assert simhash.near_duplicates(spark.createDataFrame(ODD, DOCS)).count() == len(ODD)


def test_large_groups_of_close_fingerprints(spark):
    rng = random.Random(5)
    base = rng.getrandbits(63)
    values = {base ^ (1 << rng.randrange(30)) ^ (1 << rng.randrange(30)) for _ in range(300)} | {rng.getrandbits(63) for _ in range(50)}
    for bits in (1, 2):
        links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "print long"), bits).collect()
        assert all((a ^ b).bit_count() <= bits for a, b in links)
        near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= bits]
        assert groups(values, links) == groups(values, near)


def test_pieces_equal_the_library_and_decode(spark):
    import sentencepiece
    model, rng = tokenizer("piece_bpe_32k.model"), random.Random(6)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [(i, "".join(rng.choices(kind, k=rng.randint(0, 500)))) for i, kind in enumerate(["ab", "a", "the ", "日本a", "=-", "  x", "é\na"] * 3)]
    rows += [(i, t) for i, t, *_ in ODD]
    got = sentencepieces.decode(sentencepieces.encode(spark.createDataFrame(rows, "doc_id long, text string"), model, chunk_chars=70), model)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r["doc_id"], r["ids"]) for r in got.collect()), key=key) == sorted(((i, library.encode(t or "")) for i, t in rows), key=key)
    assert sorted(r["text"] for r in got.collect()) == sorted(t or "" for _, t in rows)


def test_token_files_and_packing_hold_every_id(spark, tmp_path):
    from tokenizers import Tokenizer
    rows = [(i, t) for i, t, *_ in ODD if i not in (None, 6)] + [(6, "a  b\n\n c.d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    path = tokenizer("word_bpe_49k.json")
    ids = {i: Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    token_files.write_tokens(docs, str(tmp_path / "tokens"), path)
    start = 0
    for r in sorted(token_files.read_tokens(spark, str(tmp_path / "tokens")).collect()):
        assert (r["start"], r["n_tokens"], r["ids"]) == (start, len(ids[r["doc_id"]]), ids[r["doc_id"]])
        start += r["n_tokens"]
    pieces = packing.pack(docs, path, length=64).orderBy("sequence_id", "offset").collect()
    at = 0
    for p in pieces:
        assert (p["sequence_id"], p["offset"]) == divmod(at, 64)
        assert p["ids"] == ids[p["doc_id"]][p["start"]:p["start"] + len(p["ids"])]
        at += len(p["ids"])
    assert at == sum(map(len, ids.values()))
    assert packing.pack(docs.limit(0), path).isEmpty()


VECTORS = "vec_id long, embedding array<float>, label int"
BAD_VECTORS = [(900, None, 1), (901, [0.0] * 8, 1), (902, [1.0] * 7 + [None], 1), (903, [float("nan")] * 8, 1), (904, [1.0] * 8, None)]


def test_nearest_neighbours_find_nine_in_ten(spark):
    x = np.random.default_rng(7).normal(size=(600, 8)).astype(np.float32)
    x[500:520] = x[0]  # repeated vectors tie
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)] + BAD_VECTORS[:4], VECTORS)
    got = neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), k=10).collect()
    exact, hits = x.astype(float) @ x.astype(float).T, 0
    for q in range(0, 600, 20):
        best = [i for i in np.lexsort([np.arange(600), -exact[q]]) if i != q][:10]
        mine = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11)) and all(abs(r["score"] - exact[q, r["vec_id"]]) < 1e-12 for r in mine)
        hits += len({r["vec_id"] for r in mine} & set(best))
    assert hits >= 0.9 * 300
    assert neighbours.nearest(rows.limit(0), rows).isEmpty()


@pytest.mark.parametrize("width, spread", [(64, 0), (768, 0), (64, 1)])
def test_neighbours_of_wide_and_mixed_vectors(spark, width, spread):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(500, width)) * np.exp(spread * rng.normal(size=(500, 1)))
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(rows, rows.where("vec_id % 20 = 0")).collect()}
    exact = x @ x.T
    np.fill_diagonal(exact, -np.inf)
    best = {(q, int(i)) for q in range(0, 500, 20) for i in np.argsort(-exact[q])[:20]}
    assert len(got & best) >= 0.9 * len(best)


def test_repeated_neighbours_are_sought_in_a_short_list(spark):
    met = [(1, [(-3.0, 7), (-2.0, 5)]), (1, [(-3.0, 7), (-2.0, 4)]), (1, [(-3.0, 7), (-1.0, 9)]), (2, [(-1.0, 1)])]
    best = neighbours._best(spark.createDataFrame(met, "query long, near array<struct<less: double, id: long>>"), 3)
    assert {r["query"]: [n["id"] for n in r["near"]] for r in best.collect()} == {1: [7, 4, 5], 2: [1]}
    # Dropping repeats compares all entries with each other, so it must not see all that every table found.
    assert "array_distinct(slice(" in best._jdf.queryExecution().optimizedPlan().toString()


def test_neighbours_where_workers_lack_the_package(tmp_path):
    """Workers started in another folder can't import the package unless it was sent to them."""
    script = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from sightline.llm import neighbours
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
rows = spark.range(20).selectExpr("id vec_id", "array(1D, double(id)) embedding")
print("found", neighbours.nearest(rows, rows.where("vec_id = 0"), k=3).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, "-c", script, str(Path(__file__).parents[2]), str(tmp_path / "stored")], cwd=tmp_path,
                         env=env, capture_output=True, text=True, timeout=300)
    assert "found 3" in ran.stdout, ran.stderr[-2000:]


def test_vector_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    x = np.repeat(rng.normal(size=(60, 8)), 5, 0) + rng.normal(size=(300, 8)) * np.repeat(rng.choice([0, 0.02, 0.1], 60), 5)[:, None]
    x = x.astype(np.float32)
    label = np.arange(300) // 5 % 3
    rows = spark.createDataFrame([(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, label))] + BAD_VECTORS, VECTORS)
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = [(a, b) for a in range(300) for b in range(a + 1, 300) if label[a] == label[b] and u[a] @ u[b] >= 0.98]
    want = groups(range(300), near)
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(rows).collect()}
    assert {i: got[i]["component_id"] for i in range(300)} == want
    assert all(got[i]["n_links"] == sum(i in e for e in near) for i in range(300))
    assert all(got[i]["kept"] and not got[i]["n_links"] for i in range(900, 905)) and len(got) == 305


def test_isolated_pairs_in_a_dense_label_are_linked(spark):
    """20,000 made-up vectors at a mutual cosine of about 0.9, among them 500 pairs at 0.985."""
    rng = np.random.default_rng(10)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    x = unit(rng.normal(size=(20_000, 48)))
    x[500:1000] = unit(x[:500] * 0.85 + unit(rng.normal(size=(500, 48))) * 0.527)
    x = np.concatenate([np.full((20_000, 1), 3.0), x], 1)
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], VECTORS)
    u = unit(x)
    paired = np.flatnonzero((u[:500] * u[500:1000]).sum(1) >= 0.98)
    got = {r["vec_id"]: r["component_id"] for r in vector_dedup.near_duplicate_vectors(rows).where("n_links > 0").collect()}
    lost = [i for i in paired if got.get(i + 500, -1) != got.get(i)]
    assert len(paired) > 400 and len(lost) <= len(paired) / 1000


def test_licenses_in_any_spelling(spark):
    from sightline.llm.license_texts import LICENSES
    mit = dict(reversed(LICENSES))["MIT"]
    rows = [(1, mit.upper().replace("<YEAR>", "2020").replace("\n", "\n\n")), (2, mit + " And more."), (3, "Hi.\nlicenced under CC-BY NC 4.0"),
            (4, "Released under the MIT License"), (5, None), (6, ""), (None, "nothing")]
    got = {r["doc_id"]: (r["licenses"], r["whole_text"]) for r in licenses.find_licenses(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (["MIT"], True), 2: ([], False), 3: (["CC-BY-NC-4.0"], False), 4: (["MIT"], True), 5: ([], False),
                   6: ([], False), None: ([], False)}


def test_whole_license_texts(spark):
    from sightline.llm.license_texts import known_licenses
    known = dict(known_licenses())
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only",
             "LGPL-3.0-only", "MPL-2.0"]
    assert all(len(known[name]) > 1000 for name in names)
    docs = spark.createDataFrame([(name, known[name].upper().replace("\n", " \n\n")) for name in names], "doc_id string, text string")
    got = {r["doc_id"]: (r["licenses"], r["whole_text"]) for r in licenses.find_licenses(docs).collect()}
    assert {name: got[name] for name in names if name in got[name][0] and got[name][1]} == got and len(got) == len(names)


def test_one_document_of_each_group_stays(spark):
    from corpus_pipeline import distinct_documents
    # Made-up texts; ids are missing or repeated on purpose.
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(60)) for c in "abcd")
    rows = [(None, one), (None, two), (None, two), (7, three), (7, three), (None, three), (9, three), (7, four)]
    left = distinct_documents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["text"], r["doc_id"]) for r in left) == [(one, None), (two, None), (three, 7), (four, 7)]


def test_piece_round_trip_keeps_every_row(spark, tmp_path):
    from sightline.llm import queries
    folder = os.path.dirname(tokenizer("piece_bpe_32k.model"))
    rows = [(1, "One text."), (1, "Another text."), (None, "No id."), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.piece_round_trip(spark, str(tmp_path), folder).collect()
    assert sorted(str(r["doc_id"]) for r in got) == ["1", "1", "2", "None"] and all(r["restored"] for r in got)
