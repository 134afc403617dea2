"""Connected components against a union-find brute force, on built and real edges."""

from __future__ import annotations

from bestshelf.operators.graph import cluster_summary
from bestshelf.plans import extraction


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for item, name in edges:
        if item is None or name is None:
            continue
        a, b = find(("i", item)), find(("n", name))
        if a != b:
            parent[a] = b
    groups = {}
    for item, name in edges:
        if item is None or name is None:
            continue
        root = find(("i", item))
        g = groups.setdefault(root, (set(), set()))
        g[0].add(item)
        g[1].add(name)
    out = {}
    for items, names in groups.values():
        for i in items:
            out[i] = (min(items), len(items), len(names))
    return out


def test_chain_and_odd_edges(spark):
    edges = [(5, "a"), (3, "a"), (3, "b"), (9, "b"), (9, "c"), (1, "z"), (7, "A"),
             (7, "a "), (2, None), (None, "q"), (5, "a")]
    df = spark.createDataFrame(edges, "item_id long, name string")
    got = {r.item_id: (r.cluster_id, r.cluster_items, r.cluster_names)
           for r in cluster_summary(df).collect()}
    assert got == union_find(edges)


def test_listing_clusters_match_union_find(spark, sf001):
    ids = extraction.listing_item_ids(spark, sf001).where("item_id is not null")
    edges = [(r.item_id, r.name) for r in ids.select("item_id", "name").collect()]
    got = {r.item_id: (r.cluster_id, r.cluster_items, r.cluster_names)
           for r in extraction.product_identity_clusters(spark, sf001).collect()}
    assert got == union_find(edges)
