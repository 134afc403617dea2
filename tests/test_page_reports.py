"""Whole jobs over a few captured pages, with the expected rows written by hand.

All pages and requests here are made up for the test.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from bestshelf.plans import categories as C
from bestshelf.plans import extraction as E
from bestshelf.session import work_dir
from test_extraction import item, page

BEST = "https://shop.example/best"
PANTRY = f"{BEST}?groupCode=2"
TEN = dt.datetime(2024, 3, 1, 10)


def captured(page_id, url, html, lag=30, status=200, **after_ten):
    at = TEN + dt.timedelta(**after_ten)
    return page_id, url, at, at + dt.timedelta(seconds=lag), status, html


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    mixed = page(item("1", "찹쌀", None, "900"), item("1", "찹쌀", None, "900"),
                 item("AD", "tea, pot", "", "5"), item(None, "x"), item("5", None))
    second = captured(2, BEST, page(item("1", "b", "7", "6")), lag=7200, seconds=40)
    contents = {
        "shop_pages": ([
            captured(1, BEST, mixed, seconds=5), second, second,
            captured(3, BEST, "<html></html>", status=503, hours=1),
            captured(4, PANTRY, page(item("1", "steak")), status=None),
            captured(5, PANTRY, page(*[item(str(i), f"n{i}") for i in range(1, 202)]), days=1)],
            "page_id long, url string, captured_at timestamp, ingested_at timestamp, "
            "http_status int, html string"),
        "category_tree": (
            [("produce", 1, [("dry/beans", 11)]), ("pantry", 2, None)],
            "group_name string, group_code long, "
            "sub_groups array<struct<name: string, sub_group_code: long>>"),
        "crawl_requests": (
            [(1, None, None, TEN), (2, "pantry", None, TEN), (3, "garden", None, TEN),
             (4, "produce", "dry/beans", TEN), (5, "produce", "dry_beans", TEN)],
            "request_id long, group_name string, sub_group_name string, requested_at timestamp"),
        "food_keywords": ([("쌀", True), ("tea", True), ("zzz", True), ("steak", False)],
                          "keyword string, active boolean"),
    }
    for name, (rows, schema) in contents.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


REPORTS = [
    (C.listing_coverage, {
        (BEST, 1, 3, 4, TEN + dt.timedelta(hours=1)), (f"{BEST}?groupCode=1", 1, 0, 0, None),
        (f"{BEST}?groupCode=1&subGroupCode=11", 1, 0, 0, None),
        (PANTRY, 1, 2, 201, TEN + dt.timedelta(days=1))}),
    (E.page_extraction_summary, {
        (1, BEST, TEN + dt.timedelta(seconds=5), 5, 3, 2, 2, 0, 1),
        (2, BEST, TEN + dt.timedelta(seconds=40), 1, 1, 0, 0, 0, 0),
        (3, BEST, TEN + dt.timedelta(hours=1), 0, 0, 1, 0, 0, 0),
        (4, PANTRY, TEN, 1, 1, 0, 0, 0, 0),
        (5, PANTRY, TEN + dt.timedelta(days=1), 201, 200, 0, 0, 0, 0)}),
    (E.reject_reasons_by_url, {
        (BEST, "missing_rank", 1, 1), (BEST, "missing_name", 1, 1), (BEST, "no_items", 1, 1)}),
    (E.capture_health_by_day, {
        (dt.date(2024, 3, 1), 4, 1, 0, 2, 1), (dt.date(2024, 3, 2), 1, 0, 1, 0, 0)}),
    (E.late_captures, {
        (2, BEST, TEN + dt.timedelta(seconds=40), TEN + dt.timedelta(seconds=7240), 7200)}),
    (E.repeated_captures, {(BEST, TEN, 2, (1, 2))}),
    (E.duplicate_listing_rows, {(1, "1", "찹쌀", "N/A", "900", 2, 1)}),
    (E.rank_vs_position_mismatch, {(1, 2, "1", True), (1, 3, "AD", False)}),
    (E.keyword_share_by_url, {(BEST, 1, 3, 1), (BEST, 0, 1, 1), (PANTRY, 1, 1, 1),
                              (PANTRY, 0, 200, 1)}),
    # "steak" holds "tea" as well.
    (E.keyword_hit_counts, {("쌀", 2, 1), ("tea", 2, 2), ("zzz", 0, 0)}),
]


@pytest.mark.parametrize("job,expected", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
def test_page_report(spark, tables, job, expected):
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in row)
            for row in job(spark, tables).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_optional_price_defaults(spark, tables):
    rows = E.optional_price_defaults(spark, tables).where("page_id = 1").collect()
    assert {tuple(r) for r in rows} == {
        (1, 1, "N/A", "900", True, False), (1, 2, "N/A", "900", True, False),
        (1, 3, "", "5", False, False)}


def run_folder(spark, label, job):
    """The rows that ``job`` returns and the folder that it wrote."""
    root = Path(work_dir(spark).removeprefix("file:"))
    before = set(root.glob(f"{label}-*"))
    rows = job().collect()
    (folder,) = set(root.glob(f"{label}-*")) - before
    return rows, folder
