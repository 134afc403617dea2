"""Lake analytics and label jobs against reference SQL, tolerances and brute force."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from bestshelf.operators.similarity import near_duplicate_pairs
from bestshelf.plans import analytics as A
from compare import duck, rows_of_sql


def _landed(con):
    return con.execute(A.LANDED_SNAPSHOT_ROWS_SQL).fetchall()


def test_approx_distinct_names_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(f"""SELECT dataset, count(DISTINCT name) FROM
        ({A.LANDED_SNAPSHOT_ROWS_SQL}) WHERE name IS NOT NULL GROUP BY dataset""").fetchall())
    rows = dict(con.execute(f"""SELECT dataset, count(*) FROM ({A.LANDED_SNAPSHOT_ROWS_SQL})
        WHERE name IS NOT NULL GROUP BY dataset""").fetchall())
    got = A.approx_distinct_names(spark, sf001).collect()
    assert {r["dataset"] for r in got} == set(exact)
    for r in got:
        assert r["rows"] == rows[r["dataset"]]
        e = exact[r["dataset"]]
        if e < 1000:
            assert r["approx_names"] == e
        else:
            assert abs(r["approx_names"] - e) <= 0.05 * e


def test_approx_quantiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    amounts = {}
    for d, s in con.execute(f"""SELECT dataset, {A._amount_sql('sale_price')} FROM
            ({A.LANDED_SNAPSHOT_ROWS_SQL})""").fetchall():
        if s is not None:
            amounts.setdefault(d, []).append(s)

    def exact_q(xs, q):
        xs = sorted(xs)
        k = max(1, math.ceil(q * len(xs)))
        return xs[k - 1]

    for r in A.approx_price_quantiles(spark, sf001).collect():
        xs = amounts[r["dataset"]]
        assert r["priced_rows"] == len(xs)
        for q, v in ((0.5, r["p50_sale"]), (0.9, r["p90_sale"])):
            assert exact_q(xs, max(q - 0.01, 0)) <= v <= exact_q(xs, min(q + 0.01, 1))


def test_frequent_names_bounds(spark, sf001):
    con = duck(sf001)
    names = [r[0] for r in con.execute(f"""SELECT name FROM ({A.LANDED_SNAPSHOT_ROWS_SQL})
        WHERE dataset = 'shop_all' AND name IS NOT NULL""").fetchall()]
    n, counts = len(names), Counter(names)
    got = {r["name"]: r["approx_rows"] for r in A.frequent_names_approx(spark, sf001).collect()}
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, c in got.items():
        assert abs(c - counts[name]) <= 0.005 * n


def test_near_duplicates_recall_and_exact_scores(spark, sf001):
    con = duck(sf001)
    want = {(a, b): j for a, b, j in rows_of_sql(con, A.NEAR_DUPLICATE_PAIRS_SQL)}
    got = {(r["name_a"], r["name_b"]): r["jaccard"] for r in A.near_duplicate_names(spark, sf001).collect()}
    assert set(got) <= set(want)
    for k, v in got.items():
        assert abs(v - want[k]) < 1e-6 and v >= 0.8
    assert len(got) >= 0.95 * len(want)


def test_near_duplicates_small_cases(spark):
    names = ["abcdefghij", "abcdefghik", "xyz", "xy", "xy", None, "완전히 다른 이름입니다"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {(r.name_a, r.name_b) for r in near_duplicate_pairs(df, "name", 0.5).collect()}
    assert got == {("abcdefghij", "abcdefghik")}
