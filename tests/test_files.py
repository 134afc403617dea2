"""CSV export folders, the minute landing sequence, HTML files, JSON labelling.

Every file here is made up for the test.
"""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from bestshelf.operators import lake as L
from bestshelf.plans import exports as E
from bestshelf.sources.files import read_csv_dir, read_html_files

BOM = "﻿"
EXPORT = (BOM + ',rank,name,original_price,sale_price\n'
          '0,1,"쌀 ""10kg"", 특","39,900","29,900"\n'
          '1,2,"two\nlines",N/A,900\n'
          '2,4,NA,,"1,000"\n')
OTHER = 'name,rank,extra\nx,7,e\n'


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_folder_rules(spark):
    src = tempfile.mkdtemp(prefix="csv-src-")
    write(src, "shop_a.csv", EXPORT)
    write(src, "other.csv", OTHER)
    write(src, "a.b c+d.csv", EXPORT)
    write(src, "notes.json", "[]")
    write(os.path.join(src, "nested"), "deep.csv", EXPORT)
    rows = read_csv_dir(spark, src)
    got = {(r.dataset, r.line_no): r for r in rows.collect()}
    assert sorted({d for d, _ in got}) == ["a.b c+d", "other", "shop_a"]
    a1, a2, a3 = got[("shop_a", 1)], got[("shop_a", 2)], got[("shop_a", 3)]
    assert (a1.row_index, a1.rank, a1.name, a1.original_price) == ("0", "1", '쌀 "10kg", 특', "39,900")
    assert a2.name == "two\nlines" and a2.original_price is None and a2.sale_price == "900"
    assert a3.name is None and a3.original_price is None and a3.sale_price == "1,000"
    o = got[("other", 1)]
    assert (o.name, o.rank, o.extra, o.row_index) == ("x", "7", "e", None)


def test_landing_sequence_replaces_only_written_minutes(spark):
    root = tempfile.mkdtemp(prefix="lake-") + "/lake"

    def folder(**files):
        d = tempfile.mkdtemp(prefix="csv-")
        for name, n in files.items():
            body = "".join(f"{i},{i + 1},n{i},1,1\n" for i in range(n))
            write(d, f"{name}.csv", ",rank,name,original_price,sale_price\n" + body)
        return d

    def counts():
        df = L.read_lake(spark, root)
        return {(r.hour + r.minute, r.dataset): r["count"]
                for r in df.groupBy("hour", "minute", "dataset").count().collect()}

    E.land_csv_dir(spark, folder(a=3, b=2), root, "2024-01-02 03:04:05")
    assert counts() == {("0304", "a"): 3, ("0304", "b"): 2}
    E.land_csv_dir(spark, folder(a=1), root, "2024-01-02 03:04:59")
    assert counts() == {("0304", "a"): 1, ("0304", "b"): 2}
    E.land_csv_dir(spark, folder(a=4), root, "2024-01-02 03:05:00")
    assert counts() == {("0304", "a"): 1, ("0304", "b"): 2, ("0305", "a"): 4}
    E.land_csv_dir(spark, folder(), root, "2024-01-02 03:06:00")
    assert counts() == {("0304", "a"): 1, ("0304", "b"): 2, ("0305", "a"): 4}
    audit = tempfile.mkdtemp(prefix="audit-") + "/audit"
    diff = E.land_and_verify(spark, folder(c=5), root, "2024-01-02 03:07:00", audit_path=audit)
    assert diff.count() == 0
    footers = spark.read.parquet(audit)
    assert {r.codec for r in footers.collect()} == {"SNAPPY"}
    assert footers.agg({"num_rows": "sum"}).first()[0] == 1 + 2 + 4 + 5


def test_html_files_are_pages(spark):
    d = tempfile.mkdtemp(prefix="html-")
    write(d, "p1.html", '<div id="container"><div></div><div><ul><li><a><div><span>1</span>'
                        '</div><div><p>n</p></div></a></li></ul></div></div>')
    write(d, "skip.txt", "x")
    pages = read_html_files(spark, d)
    assert pages.count() == 1 and pages.first().url.endswith("p1.html")


def test_lake_of_bare_folders(spark, tmp_path):
    import pandas as pd
    for place, frame in (("2024/03/01/10/05/shop a+b", {"rank": [1, 2], "name": ["x", "y"]}),
                         ("2024/03/02/00/00/prices", {"rank": ["1"], "seller": ["s"]})):
        path = tmp_path / f"{place}.snappy.parquet"
        path.parent.mkdir(parents=True)
        pd.DataFrame(frame).to_parquet(path, compression="snappy")
    root = str(tmp_path)
    got = L.read_bare_lake(spark, root, dataset="shop a+b").orderBy("rank").collect()
    assert [r.asDict() for r in got] == [
        {"rank": i, "name": n, "year": "2024", "month": "03", "day": "01", "hour": "10",
         "minute": "05", "dataset": "shop a+b"} for i, n in ((1, "x"), (2, "y"))]
    assert [r.seller for r in L.read_bare_lake(spark, root, day="2024-03-02").collect()] == ["s"]
    audit = L.footer_audit(spark, root).collect()
    assert {(r.dataset, r.minute_path, r.num_rows, r.codec) for r in audit} == {
        ("shop a+b", "2024/03/01/10/05", 2, "SNAPPY"), ("prices", "2024/03/02/00/00", 1, "SNAPPY")}
