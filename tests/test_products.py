"""Facts, product ids and served requests over both sources, against hand-written rows.

All names, pages and requests are made up for the test.
"""

from __future__ import annotations

import collections
import datetime
import os
import random

from bestshelf.operators.graph import name_components
from bestshelf.plans.extraction import first_capture_after, listing_item_ids, overall_list_by_group
from bestshelf.sources.tables import category_tree, shop_pages

LAKE = ("dataset string, year string, month string, day string, hour string, minute string, "
        "rank long, name string, sale_price string")


def _lake(spark, *rows):
    return spark.createDataFrame([(d, "2024", "03", day, hour, "00", rank, name, price)
                                  for d, day, hour, rank, name, price in rows], LAKE)


def test_names_get_the_component_of_their_items(spark):
    links = [(5, "a"), (3, "a"), (3, "b"), (7, "c"), (8, "c"), (None, "d"), (9, None), (5, "a")]
    found = name_components(spark.createDataFrame(links, "item_id long, name string")).collect()
    assert {r.name: r.component for r in found} == {"a": 3, "b": 3, "c": 7} and len(found) == 3


def test_every_request_gets_its_first_later_capture(spark):
    rng = random.Random(4)
    start = datetime.datetime(2024, 3, 1)

    def moment():
        return start + datetime.timedelta(seconds=rng.randrange(400) / 2)

    urls = ["hot"] * 8 + ["b", "c", "never"]
    requests = [(i, rng.choice(urls), moment(), None) for i in range(600)] + [(600, None, start, "unknown_group")]
    captures = [(i, rng.choice(urls[:-1] + ["other"]), moment()) for i in range(-150, 150)]
    got = first_capture_after(
        spark.createDataFrame(requests, "request_id long, url string, requested_at timestamp, error string"),
        spark.createDataFrame(captures, "page_id long, url string, captured_at timestamp")).collect()
    assert len(got) == len(requests)
    for row in got:
        _, url, asked, error = requests[row.request_id]
        later = sorted((t, i) for i, u, t in captures if u == url and t >= asked)
        if error or not later:
            want = (url, "unknown_group" if error else "waiting", None, None, None)
        else:
            want = (url, "served", later[0][1], later[0][0], int((later[0][0] - asked).total_seconds()))
        assert tuple(row)[1:] == want


def test_groups_fill_the_overall_list(spark, sf001):
    base = "https://shop.example/best"
    urls = {}
    for group in category_tree(spark, sf001).collect():
        own = f"{base}?groupCode={group.group_code}"
        urls[group.group_name] = {own} | {f"{own}&subGroupCode={s.sub_group_code}"
                                          for s in group.sub_groups or [] if s.sub_group_code}
    pages = {r.page_id: r for r in shop_pages(spark, sf001).select("page_id", "url", "captured_at").collect()}
    items = listing_item_ids(spark, sf001).collect()
    groups = collections.defaultdict(set)
    for r in items:
        for name, own in urls.items():
            if r.item_id is not None and pages[r.page_id].url in own:
                groups[r.item_id].add(name)
    found, days = collections.defaultdict(list), collections.Counter()
    for r in items:
        if pages[r.page_id].url == base:
            day = pages[r.page_id].captured_at.date()
            days[day] += 1
            for name in groups[r.item_id] or {None}:
                found[day, name].append(r)
    want = {(day, name, len(rows), len({r.item_id for r in rows if r.item_id is not None}),
             min(r.position for r in rows), round(len(rows) / days[day], 9)) for (day, name), rows in found.items()}
    got = [(*tuple(r)[:5], round(r.share, 9)) for r in overall_list_by_group(spark, sf001).collect()]
    assert len(got) == len(want) and set(got) == want
