"""The web archive and the vector forest, against plain statements of their results."""

from __future__ import annotations

import hashlib

import numpy as np

from bestshelf.llm import vector_forest, warc_archive


def test_archive(spark, tmp_path):
    long = "é" * 600
    pages = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: "", 7: long + "x"}
    table = spark.createDataFrame([(i, "https://shop.example/a\r\nb", html, "p")
                                   for i, html in pages.items()],
                                  "page_id long, url string, html string, payload string")
    warc_archive.write_archive(table, f"{tmp_path}/warc")
    rows = {r.record_id: r for r in warc_archive.read_archive(spark, f"{tmp_path}/warc").collect()}
    for i, html in pages.items():
        payload = (html or "").encode()
        head, _, block = bytes(rows[i].record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert bytes(rows[i].payload) == payload
        assert fields["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(payload).hexdigest()
        assert fields["WARC-Type"] == ("revisit" if i == 1 else "response")
        assert fields.get("WARC-Refers-To") == ("<urn:x-page:2>" if i == 1 else None)
        assert block == (b"" if i == 1 else payload) + b"\r\n\r\n"
        assert int(fields["Content-Length"]) == len(block) - 4
    assert spark.read.parquet(f"{tmp_path}/warc/payloads").count() == 4
    warc_archive.write_archive(table.where("false"), f"{tmp_path}/none")
    assert warc_archive.read_archive(spark, f"{tmp_path}/none").count() == 0


def test_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((1500, 16))
    near = centres[:60] + 0.1 * rng.standard_normal((60, 16))
    good = [*centres.tolist(), *near.tolist(), *centres[:3].tolist(), (centres[5] * 1e-30).tolist()]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15,
           [1.0, 2.0], []]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate([*good, *odd])],
                                  "vec_id long, embedding array<double>, n_links int")
    rows = {r.vec_id: r for r in vector_forest.near_vectors(table).collect()}
    unit = np.array(good) / np.linalg.norm(good, axis=1, keepdims=True)
    links = unit @ unit.T >= vector_forest.MIN_COSINE
    np.fill_diagonal(links, False)
    want = links.sum(axis=1)
    got = np.array([rows[i].n_links for i in range(len(good))])
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum()
    assert rows[1500].component_id == 0 and not rows[1500].kept
    assert all(rows[i].n_links == 0 and rows[i].component_id == i and rows[i].kept
               for i in range(len(good), len(good) + len(odd)))
    assert vector_forest.near_vectors(table.where("false")).count() == 0


def test_vectors_of_several_lengths_and_usual_widths(spark):
    rng = np.random.default_rng(2)
    groups = []
    for width, n in ((768, 1500), (24, 400)):
        base = rng.standard_normal((n, width))
        near = base[:200] + 0.2 * rng.standard_normal((200, width))
        groups.append(np.concatenate((base, near)).tolist())
    rows = [(i, v) for i, v in enumerate([*groups[0], *groups[1], [1.0, 2.0], [2.0, 4.0]])]
    got = {r.vec_id: r for r in vector_forest.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    start = 0
    for vectors in groups:
        unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
        links = unit @ unit.T >= vector_forest.MIN_COSINE
        np.fill_diagonal(links, False)
        found = np.array([got[start + i].n_links for i in range(len(vectors))])
        assert (found <= links.sum(axis=1)).all() and found.sum() >= 0.9 * links.sum() > 300
        start += len(vectors)
    assert got[start].n_links == 1 and got[start + 1].component_id == start


def test_large_leaves_are_split_until_they_are_small(spark, monkeypatch):
    rng = np.random.default_rng(7)
    base = rng.standard_normal((5000, 48))
    near = base[:500] + 0.15 * rng.standard_normal((500, 48))
    group = base[0] + 0.01 * rng.standard_normal((700, 48))  # near copies that no split parts
    vectors = np.concatenate((base, near, group))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())],
                                  "vec_id long, embedding array<double>")
    for name, value in {"FIT_VECTORS": 40, "LEAF_VECTORS": 200, "LARGE_LEAF": 600, "PART": 500}.items():
        monkeypatch.setattr(vector_forest, name, value)
    rounds, split = [], vector_forest._split_again

    def watched(routed, kind):
        sizes = {r.leaf: r["count"] for r in routed.selectExpr("explode(leaves) AS leaf")
                 .groupBy("leaf").count().collect()}
        rounds.append(sizes)
        return split(routed, kind)

    monkeypatch.setattr(vector_forest, "_split_again", watched)
    got = {r.vec_id: r for r in vector_forest.near_vectors(table).collect()}
    assert len(rounds) > 1 and max(rounds[0].values()) > 600
    assert max(size for leaf, size in rounds[-1].items() if leaf >= 0) <= 600
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= vector_forest.MIN_COSINE
    np.fill_diagonal(links, False)
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links.sum(axis=1)).all()
    assert found[5500:].min() >= 699
    pairs = np.arange(1, 500)[links[np.arange(1, 500), np.arange(5001, 5500)]]
    assert len(pairs) > 400 and (found[pairs] > 0).mean() >= 0.9
