"""Category dimension and request resolution, against reference SQL and by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bestshelf.operators import categories as C
from bestshelf.plans import categories as P
from compare import assert_same_rows, duck

CASES = [
    (P.category_dimension, P.CATEGORY_DIMENSION_SQL),
    (P.listing_url, P.LISTING_URL_SQL),
    (P.group_lookup, P.GROUP_LOOKUP_SQL),
    (P.resolve_category_requests, P.RESOLVE_CATEGORY_REQUESTS_SQL),
    (P.subgroup_lookup, P.SUBGROUP_LOOKUP_SQL),
    (P.safe_name, P.SAFE_NAME_SQL),
    (P.dataset_name, P.DATASET_NAME_SQL),
    (P.unknown_group_requests, P.UNKNOWN_GROUP_REQUESTS_SQL),
    (P.dataset_name_collisions, P.DATASET_NAME_COLLISIONS_SQL),
    (P.read_captured_pages, P.READ_CAPTURED_PAGES_SQL),
    (P.request_volume_by_day, P.REQUEST_VOLUME_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


TREE = [
    ("produce", 1, [("fruit", 11), ("grains/beans", 12), ("fruit", 99), ("bakery", 0)]),
    ("pantry", 2, None),
    ("kitchen", 3, []),
]
TREE_SCHEMA = ("group_name string, group_code long, "
               "sub_groups array<struct<name:string, sub_group_code:long>>")


def test_resolution_rules(spark):
    tree = spark.createDataFrame(TREE, TREE_SCHEMA)
    requests = spark.createDataFrame([
        (1, "produce", "fruit"),          # first of two 'fruit' entries wins
        (2, "produce", "grains/beans"),
        (3, "produce", "grains_beans"),   # unknown subgroup: group URL, same dataset name
        (4, "produce", "bakery"),         # code 0 counts as no subgroup code
        (5, "Produce", None),             # case matters: unknown group
        (6, None, "fruit"),               # null group: the overall list
        (7, "pantry", "x"),               # no subgroup list
        (8, "kitchen", None),
        (9, "produce ", None),            # trailing space matters
    ], "request_id long, group_name string, sub_group_name string")
    got = {r["request_id"]: r for r in C.resolve_requests(requests, tree).collect()}
    base = "https://shop.example/best"
    assert got[1]["sub_group_code"] == 11 and got[1]["sub_group_matched"] is True
    assert got[1]["url"] == base + "?groupCode=1&subGroupCode=11"
    assert got[2]["dataset"] == "shop_produce_grains_beans"
    assert got[3]["dataset"] == "shop_produce_grains_beans"
    assert got[3]["url"] == base + "?groupCode=1" and got[3]["sub_group_matched"] is False
    assert got[4]["sub_group_code"] is None and got[4]["sub_group_matched"] is True
    assert got[4]["url"] == base + "?groupCode=1"
    assert got[5]["error"] == "unknown_group" and got[5]["url"] is None
    assert got[5]["dataset"] is None and got[5]["group_code"] is None
    assert got[6]["url"] == base and got[6]["dataset"] == "shop_all"
    assert got[6]["error"] is None and got[6]["group_code"] is None
    assert got[7]["url"] == base + "?groupCode=2" and got[7]["sub_group_matched"] is False
    assert got[8]["dataset"] == "shop_kitchen" and got[8]["sub_group_matched"] is None
    assert got[9]["error"] == "unknown_group"
    collisions = C.dataset_collisions(C.resolve_requests(requests, tree)).collect()
    assert [(r["dataset"], r["requests"]) for r in collisions] == [("shop_produce_grains_beans", 2)]


def test_dimension_keeps_groups_without_subgroups(spark):
    tree = spark.createDataFrame(TREE, TREE_SCHEMA)
    rows = C.category_dimension(tree).orderBy("group_name", "ordinal").collect()
    assert [(r["group_name"], r["ordinal"], r["sub_group_code"]) for r in rows] == [
        ("kitchen", None, None), ("pantry", None, None),
        ("produce", 1, 11), ("produce", 2, 12), ("produce", 3, 99), ("produce", 4, 0)]


def test_lookups_broadcast_the_dimension(spark):
    tree = spark.createDataFrame(TREE, TREE_SCHEMA)
    requests = spark.createDataFrame([(1, "produce", "fruit")],
                                     "request_id long, group_name string, sub_group_name string")
    plan = C.resolve_requests(requests, tree)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_safe_name_laws(spark):
    names = ['a<b>c:d"e/f\\g|h?i*j', "공백 유지", "plain", ""]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    out = df.select("name", F.translate("name", '<>:"/\\|?*', "_" * 9).alias("t"),
                    C.safe_name("name").alias("s"))
    out = out.select("name", "s", C.safe_name("s").alias("twice")).collect()
    for r in out:
        assert len(r["s"]) == len(r["name"]) and r["twice"] == r["s"]
    assert out[0]["s"] == "a_b_c_d_e_f_g_h_i_j"
