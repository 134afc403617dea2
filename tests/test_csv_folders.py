"""Folders of unrelated CSV files land with each file's own columns and types.

Every file here is made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from bestshelf.sources.files import read_csv_dir

RUN = "2024-03-01 10:15:30"
WIDE = ['"first\nname"', *(f"h{i}" for i in range(1, 100))]
FILES = {
    "wide": ",".join(WIDE) + "\n" + ",".join(str(i) for i in range(100)) + "\n",
    "repeated": "a,a,a.1\n1,2.5,x\n",
    "Upper": "Name,NAME\nq,1\n",
    "lower": "name\nq\n",
    "own": "line_no,year,rank,dataset\n7,1999,gold,mine\n",
    "own2": "line_no,year,rank,dataset\n8,2000,silver,yours\n",
    "types": "id,whole,number,text,none\n-5,900,1,1,\n6,,1e3,\"1,000\",N/A\n",
    "ragged": "k,v\n1,2,3\n4\n",
    "a.b c+d%20[1]": "﻿,rank\n0,\"two\nlines\"\n",
    "007": "x\n1\n",
    "empty": "",
    "header": "p,q\n",
}
LANDED = {
    "wide": [{("first\nname" if i == 0 else f"h{i}"): i for i in range(100)}],
    "repeated": [{"a": 1, "a.2": 2.5, "a.1": "x"}],
    "Upper": [{"Name": "q", "NAME.1": 1}],
    "lower": [{"name": "q"}],
    "own": [{"line_no": 7, "year": 1999, "rank": "gold", "dataset": "mine"}],
    "own2": [{"line_no": 8, "year": 2000, "rank": "silver", "dataset": "yours"}],
    "types": [{"id": -5, "whole": 900, "number": 1.0, "text": "1", "none": None},
              {"id": 6, "whole": None, "number": 1000.0, "text": "1,000", "none": None}],
    "ragged": [{"k": 1, "v": 2, "Unnamed: 2": 3}, {"k": 4, "v": None, "Unnamed: 2": None}],
    "a.b c+d%20[1]": [{"Unnamed: 0": 0, "rank": "two\nlines"}],
    "007": [{"x": 1}],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("csv folder")
    for stem, text in FILES.items():
        (path / f"{stem}.csv").write_text(text, encoding="utf-8")
    (path / "notes.txt").write_text("a,b\n1,2\n")
    (path / "below").mkdir()
    (path / "below" / "deep.csv").write_text("a\n1\n")
    return str(path)


def test_files_of_all_layouts_as_one_table_of_text(spark, folder):
    rows = {(r.dataset, r.line_no): r for r in read_csv_dir(spark, folder).collect()}
    assert rows["wide", 1]["h99"] == "99" and rows["wide", 1]["first\nname"] == "0"
    assert rows["own", 1]["dataset.1"] == "mine" and rows["own", 1]["line_no.1"] == "7"
    names = [c for c in read_csv_dir(spark, folder).columns if c.lower() == "name"]
    assert len(names) == 1 and rows["Upper", 1][names[0]] == rows["lower", 1][names[0]] == "q"
    assert rows["types", 2]["number"] == "1e3" and rows["types", 2]["none"] is None
