"""Lexical search and the Merkle manifest, against plain statements of their results.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bestshelf.llm import lexical_search, merkle_manifest

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def _ranking(docs, queries, top=20):
    """(query place, rank, doc_id, score) by a plain scan of all documents."""
    words = [(i, Counter(TERM.findall((t or "").translate(A_TO_Z)))) for i, t in docs]
    words = [(i, w) for i, w in words if w]
    n_docs, total = len(words), sum(w.total() for _, w in words)
    holders = Counter(t for _, w in words for t in w)
    out = []
    for place, text in enumerate(queries):
        asked = TERM.findall((text or "").translate(A_TO_Z))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                  for t in asked}
        scores = []
        for i, w in words:
            m = 75 + (25 * w.total() * n_docs) // total
            score = sum(weight[t] * ((10**9 * w[t]) // (1000 * w[t] + 12 * m)) for t in asked)
            if score > 0:
                scores.append((-score, i))
        out += [(place, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def test_search_ranks_odd_rows_like_a_plain_scan(spark):
    docs = [(1, "The cat sat; the CAT slept."), (2, "été à la mer_mer 3.5"), (3, None), (4, ""),
            (5, "...!"), (6, "the " * 5000 + "cat"), (7, "the cat sat the cat slept"), (9, "dog"),
            (9, "cat"), (-4, "dog")]
    queries = ["cat the the", "ÉTÉ été mer 5", None, "", "unknown words", "dog", "dog"]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs],
                                  "doc_id long, text string, score int, query int")
    asked = spark.createDataFrame([(i, q, 0) for i, q in enumerate(queries)],
                                  "item_id int, text string, rank int")
    got = lexical_search.rank_documents(table, asked)
    assert sorted(map(tuple, got.collect())) == _ranking(docs, queries)
    assert lexical_search.rank_documents(table.where("false"), asked).count() == 0
    assert lexical_search.rank_documents(table, asked.where("false")).count() == 0
    no_ids = lexical_search.rank_documents(
        spark.createDataFrame([(None, "dog"), (1, "dog")], "doc_id long, text string"),
        spark.createDataFrame([(None, "dog"), (None, "dog")], "item_id string, text string"))
    assert [(r.item_id, r["rank"], r.doc_id) for r in no_ids.orderBy("rank").collect()] == [
        (None, 1, None), (None, 1, None), (None, 2, 1), (None, 2, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_on_real_documents(spark, monkeypatch, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    monkeypatch.setattr(lexical_search, "CELLS", 200_000)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text").collect()
    got = lexical_search.benchmark_matches(spark, root).collect()
    want = _ranking([(r.doc_id, r.text) for r in docs], [r.text for r in items])
    assert sorted((r.item_id is not None, r.item_id, r["rank"], r.doc_id, r.score) for r in got) == sorted(
        (items[q].item_id is not None, items[q].item_id, rank, i, s) for q, rank, i, s in want)


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The top of a tree and the siblings of every leaf, marked by their side."""
    nodes, places, paths = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            other = place ^ 1
            paths[leaf].append((other < place, nodes[other]) if other < len(nodes) else None)
        nodes = [_h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        places = [place // 2 for place in places]
    return nodes[0], paths


def _proofs(rows):
    """doc_id to (leaf, subroot, root, proof, folded root, verified)."""
    def leaf(r, extra=0):
        values = (r["doc_id"], r["source"], r["lang"],
                  None if r["n_chars"] is None else r["n_chars"] + extra, r["text"])
        return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        groups[r["lang"]].append(r)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf(r) for r in groups[g]]) for g in langs}
    root, tops = _tree([trees[g][0] for g in langs])
    out = {}
    for g, top in zip(langs, tops):
        for r, path in zip(groups[g], trees[g][1]):
            changed = zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0
            node = leaf(r, 1 if changed else 0)
            for step in path + top:
                node = _h(node) if step is None else _h(step[1], node) if step[0] else _h(node, step[1])
            proof = _h(*[step[1] for step in path + top if step])
            out[r["doc_id"]] = (leaf(r), trees[g][0], root, proof, node, node == root)
    return out


@pytest.mark.parametrize("folder, step", [("sf0.001", 10), ("odd", 3)])
def test_manifest_of_real_documents(spark, monkeypatch, folder, step):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    monkeypatch.setattr(merkle_manifest, "STEP", step)
    rows = [r.asDict() for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in merkle_manifest.document_proofs(spark, root).collect()}
    assert got == _proofs(rows)


def test_manifest_with_far_repeated_and_missing_ids(spark):
    ids = [0, 1, 63, 64, -1, -(1 << 63), (1 << 63) - 1, 1 << 40, (1 << 40) + 1, 1 << 22]
    rows = [(i, None, _h(str(i)), 0) for i in ids] + [
        (5, "x", _h("a"), 0), (5, "x", _h("a"), 0), (5, "x", _h("b"), 0), (None, "x", _h("c"), 0)]
    leaves = spark.createDataFrame(rows, "id long, group string, leaf string, place int").drop("place")
    got = (merkle_manifest.manifest(leaves)
           .withColumn("found", merkle_manifest.folded(F.col("leaf"), F.col("path"))).collect())
    top, _ = _tree([_h(str(i)) for i in sorted(ids)])
    kept = min(_h("a"), _h("b"))
    assert {r.subroot for r in got if r.group is None} == {top}
    assert {r.root for r in got} == {_h(top, kept)}
    assert all(r.found == r.root for r in got if r.group is None or r.leaf == kept)
    assert {r.found == r.root for r in got if r.id == 5} == {True, False}
    assert [(r.path, r.subroot) for r in got if r.id is None] == [(None, None)]
    assert merkle_manifest.manifest(leaves.where("false")).count() == 0
