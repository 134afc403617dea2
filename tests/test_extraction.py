"""Listing extraction on hand-built pages: one case per rule, plus broken markup.

All pages here are made up for the test.
"""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from bestshelf.operators import extract as X
from bestshelf.operators import html_items
from bestshelf.operators.html_items import item_fields, page_items


def item(rank="1", name="찹쌀 10kg", original="39,900", sale="29,900", href="/item/1",
         original_cls="text text__value", sale_cls="text text__value"):
    rank_html = "" if rank is None else f"<span>{rank}</span>"
    name_html = "" if name is None else f"<p>{name}</p>"
    orig_html = ("" if original is None else
                 f'<div class="box__price-original"><span class="{original_cls}">{original}</span></div>')
    sale_html = ("" if sale is None else
                 f'<div class="box__price-seller"><span class="{sale_cls}">{sale}</span></div>')
    return (f'<li><a href="{href}"><div>{rank_html}</div><div>{name_html}'
            f'<div class="box__badge"></div>{orig_html}{sale_html}</div></a></li>')


def page(*items, lists=None, head="", before=""):
    body = lists if lists is not None else "<ul>" + "".join(items) + "</ul>"
    return (f"<html><head>{head}</head><body><div id=\"container\">{before}<div>header</div>"
            f"<div>{body}</div></div></body></html>")


def fields(html):
    return [item_fields(i)[:4] for i in page_items(html)]


def split(spark, pages):
    df = spark.createDataFrame(pages, "page_id long, html string")
    return {(r.page_id, r.position): r for r in X.split_rejects(X.extract_items(df)).collect()}


def test_minimal_item():
    assert fields(page(item())) == [("1", "찹쌀 10kg", "39,900", "29,900")]


def test_absent_and_empty_prices():
    got = fields(page(item(original=None), item(sale=None), item(original="", sale="")))
    assert got == [("1", "찹쌀 10kg", None, "29,900"), ("1", "찹쌀 10kg", "39,900", None),
                   ("1", "찹쌀 10kg", "", "")]


def test_class_tokens_any_order_and_direct_child():
    got = fields(page(item(original_cls="text__value big text"),
                      item(sale_cls="text__value")))
    assert got[0][2] == "39,900" and got[1][3] is None
    wrapped = page('<li><a><div><span>1</span></div><div><p>n</p><div class="box__price-seller">'
                   '<em><span class="text text__value">5</span></em></div></div></a></li>')
    assert fields(wrapped) == [("1", "n", None, None)]


def test_rendered_text_rules():
    got = fields(page(item(name="  A &amp;  <b>B</b> ", rank=" 7 ")))
    assert got == [("7", "A & B", "39,900", "29,900")]
    got = fields(page(item(name="x<script>var a = '</p>';</script>y")))
    assert got[0][1] == "xy"


def test_second_div_and_leading_p():
    assert fields(page(item(), before="<p>notice</p>")) == fields(page(item()))


def test_several_lists_take_first_list_with_ith_item():
    lists = ("<ul>" + item(rank="a1") + item(rank="a2") + "</ul>"
             + "<ul>" + item(rank="b1") + item(rank="b2") + item(rank="b3") + "</ul>")
    assert [f[0] for f in fields(page(lists=lists))] == ["a1", "a2", "b3"]


def test_cap_applies_before_rejects(spark):
    items = [item(rank=str(i), name=None if i == 3 else f"n{i}") for i in range(1, 206)]
    got = split(spark, [(1, page(*items))])
    listings = [k for k, r in got.items() if r.kind == "listing"]
    rejects = [r for r in got.values() if r.kind == "reject"]
    assert len(listings) == 199 and [(r.position, r.error) for r in rejects] == [(3, "missing_name")]
    assert max(p for _, p in got) == 200
    df = spark.createDataFrame([(1, page(*items))], "page_id long, html string")
    listed = X.with_row_index(X.listings_of(X.split_rejects(X.extract_items(df))))
    index = {r.position: r.row_index for r in listed.collect()}
    assert index[4] == 2 and index[2] == 1
    counts = X.page_item_counts(X.extract_items(df)).first()
    assert (counts.items_found, counts.items_kept, counts.items_beyond_cap) == (205, 200, 5)


def test_reject_reasons_and_identical_items(spark):
    got = split(spark, [(1, page(item(rank=None, name=None), item(rank=None), item(name=None),
                                 item(), item()))])
    assert [got[(1, p)].error for p in (1, 2, 3)] == ["missing_rank", "missing_rank",
                                                       "missing_name"]
    assert got[(1, 4)].kind == "listing" and got[(1, 5)].kind == "listing"
    assert got[(1, 1)].rank is None and got[(1, 1)].name is None


def test_pages_without_items(spark):
    got = split(spark, [(1, None), (2, ""), (3, "<html><body><h1>503</h1></body></html>"),
                        (4, '<div id="container"><div></div><div><ul></ul></div></div>')])
    assert sorted(got) == [(1, None), (2, None), (3, None), (4, None)]
    assert {r.error for r in got.values()} == {"no_items"}


def test_broken_markup_never_fails():
    html = ('<div id="container"><div></div><div><ul><li><a href="/item/9"><div><span>1</span>'
            '</div><div><p>a<br>b</p></div></a><li><a><div><span>2</span></div><div><p>c'
            '</div></a></ul></div></div>')
    got = fields(html)
    assert got == [("1", "ab", None, None), ("2", "c", None, None)]
    assert fields("<<<>>><div id='container'><div></div><div><ul><li>") == []


def test_cut_off_last_item_is_ignored():
    whole = page(item(rank="1"), item(rank="2"))
    cut = whole[: whole.index('<li><a href="/item/1"><div><span>2') + 40]
    assert [f[0] for f in fields(cut)] == ["1"]


def test_script_text_with_tags_in_head():
    head = '<script>var tpl = "</p><li>";</script>'
    assert fields(page(item(), head=head)) == fields(page(item()))


def test_item_ids_from_links(spark):
    hrefs = ["/item/7301204457", "/item/12?x=1", "/item/12#top", "/item/abc", "/other/5",
             "/item/1234567890123456789"]
    df = spark.createDataFrame([(h,) for h in hrefs], "href string")
    got = [r[0] for r in df.select(X.item_id_from_href("href")).collect()]
    assert got == [7301204457, 12, 12, None, None, None]


def test_extraction_keeps_partition_independence(spark, sf001):
    from bestshelf.sources.tables import shop_pages
    pages = shop_pages(spark, sf001).select("page_id", "html")
    a = X.extract_items(pages.repartition(1)).select("page_id", "position", "rank", "name")
    b = X.extract_items(pages.repartition(7)).select("page_id", "position", "rank", "name")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_listing_fields_never_null(spark, sf001):
    from bestshelf.plans import extraction
    s = extraction.split_rejects(spark, sf001)
    listings = s.where(F.col("kind") == "listing")
    assert listings.where(F.col("rank").isNull() | F.col("name").isNull()
                          | F.col("original_price").isNull()
                          | F.col("sale_price").isNull()).count() == 0
    items = extraction.explode_items(spark, sf001).count()
    assert s.where(F.col("position").isNotNull()).count() == items


def test_redelivery_dedup_paths_agree(spark):
    import os
    from bestshelf.sources.pages import page_items
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    cols = ["page_id", "position", "rank", "name", "original_price", "sale_price"]
    a = page_items(spark, odd).select(*cols)
    b = page_items(spark, odd, by_page=True).select(*cols)
    assert a.count() == b.count() == a.distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    pages = spark.read.parquet(os.path.join(odd, "shop_pages.parquet"))
    assert pages.count() > pages.select("page_id").distinct().count()


def test_pages_are_scanned_and_parsed_once(spark):
    import os
    from bestshelf.plans import categories, extraction
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for job, scans, parses in (
            (extraction.explode_items, 1, 1), (categories.read_captured_pages, 1, 0),
            (extraction.latest_snapshot_per_url, 0, 0)):  # both happen before its checkpoint
        plan = job(spark, odd)._jdf.queryExecution().sparkPlan().toString()
        reads = [line for line in plan.splitlines() if "FileScan" in line and "html#" in line]
        assert (len(reads), plan.count("MapInArrow")) == (scans, parses), job.__name__


def test_latest_snapshot_is_the_newest_capture_with_listings(spark, tmp_path):
    from datetime import datetime
    from bestshelf.plans import extraction
    rows = [(1, "a", datetime(2024, 1, 1, 10), page(item(name="old"))),
            (2, "a", datetime(2024, 1, 1, 11), page(item(name=None), item(rank="2", name="new"))),
            (2, "a", datetime(2024, 1, 1, 11), page(item(name=None), item(rank="2", name="new"))),
            (3, "a", datetime(2024, 1, 1, 12), page(item(rank=None))),
            (4, "b", datetime(2024, 1, 1, 9), page(item(name="only")))]
    (spark.createDataFrame(rows, "page_id long, url string, captured_at timestamp, html string")
     .repartition(3).write.parquet(f"{tmp_path}/shop_pages.parquet"))
    got = extraction.latest_snapshot_per_url(spark, str(tmp_path)).collect()
    assert sorted((r.url, r.page_id, r.position, r.row_index, r.name) for r in got) == [
        ("a", 2, 2, 0, "new"), ("b", 4, 1, 0, "only")]


def test_matches_independent_extractor_on_all_pages(sf001):
    import os

    import pyarrow.parquet as pq

    from bestshelf.operators.html_items import item_fields as fast_fields
    from bestshelf.operators.html_items import page_items as fast_items
    from independent_extractor import extract

    root = os.environ["TEST_DATA_DIR"]
    checked = 0
    for folder in (sf001, os.path.join(root, "odd")):
        table = pq.read_table(os.path.join(folder, "shop_pages.parquet"), columns=["html"])
        for html in table.column("html").to_pylist():
            want, found = extract(html)
            items = fast_items(html)
            assert len(items) == found
            assert [fast_fields(i)[:4] for i in items[:200]] == want
            checked += 1
    assert checked > 100


@pytest.mark.parametrize("html", ["<a " * 350_000, "<div><li " * 100_000, "<a '" * 250_001 + ">"])
def test_a_megabyte_of_unclosed_tags_is_parsed_in_linear_time(html):
    start = time.monotonic()
    assert page_items(html) == []
    assert time.monotonic() - start < 5


def test_a_page_that_cannot_be_parsed_is_a_reject(spark, monkeypatch):
    def fail(html):
        raise ValueError(html)

    monkeypatch.setattr(html_items, "page_items", fail)
    pages = spark.createDataFrame([(1, "<ul>")], "page_id long, html string")
    split = X.split_rejects(X.extract_items(pages)).collect()
    assert [(r.page_id, r.kind, r.error) for r in split] == [(1, "reject", "parse_error")]
