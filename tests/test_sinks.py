"""Sink round trips, byte-level format checks, and the export pipelines."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from bestshelf.operators import sinks as S
from bestshelf.plans import exports as E
from bestshelf.plans import sinks as P
from compare import assert_same_rows, duck, rows_of_spark

CASES = [
    (P.json_records_sink, P.JSON_RECORDS_SINK_SQL),
    (P.csv_bom_sink, P.CSV_BOM_SINK_SQL),
    (P.snappy_parquet_sink, P.SNAPPY_PARQUET_SINK_SQL),
    (P.three_format_export, P.THREE_FORMAT_EXPORT_SQL),
    (P.label_listing_file, P.LABEL_LISTING_FILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


ODD_ROWS = [
    # Made-up listing rows for the test: quotes, commas, line breaks, padding,
    # empty text, nulls, NFD Hangul and a leading BOM-like character.
    ("f/a/20240301-0000/shop_x.csv", "shop_x", 1, 0, "1", 'say "hi", ok', "", None),
    ("f/a/20240301-0000/shop_x.csv", "shop_x", 2, 1, "AD", "two\nlines\r\nhere", "  pad ", "1,000"),
    ("f/a/20240301-0000/shop_y.csv", "shop_y", 1, None, None, "쌀 10kg", "N/A", ""),
    ("f/a/20240301-0000/shop_y.csv", "shop_y", 2, 5, "3", "살", "﻿x", "x"),
]
ODD_SCHEMA = ("file_path string, dataset string, line_no long, row_index long, rank string, "
              "name string, original_price string, sale_price string")


def _odd(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)
    return df.withColumn("export_minute", F.to_timestamp(F.lit("2024-03-01 00:00:00"))).select(
        *P.RECORD_COLUMNS)


def test_odd_rows_round_trip_every_format(spark):
    df = _odd(spark)
    want = rows_of_spark(df)
    root = tempfile.mkdtemp(prefix="sinks-")
    S.write_json_records(df, f"{root}/json")
    S.write_csv_bom(df.select(*P.CSV_ORDER, "dataset"), f"{root}/csv")
    S.write_snappy_parquet(df, f"{root}/parquet")
    got_json = S.read_json_records(spark, f"{root}/json", P._schema(P.RECORD_COLUMNS))
    got_csv = S.read_csv_bom(spark, f"{root}/csv", P._schema(P.CSV_ORDER))
    got_pq = S.read_parquet(spark, f"{root}/parquet", P._schema(P.RECORD_COLUMNS))
    for got in (got_json, got_csv, got_pq):
        assert rows_of_spark(got.select(*P.RECORD_COLUMNS)) == want
    for f in glob.glob(f"{root}/csv/dataset=*/*.csv"):
        head = open(f, "rb").read()
        assert head.startswith(b"\xef\xbb\xbf,file_path,")
    text = b"".join(open(f, "rb").read() for f in glob.glob(f"{root}/json/dataset=*/*.json"))
    assert "쌀".encode("utf-8") in text and b"\\u" not in text
    assert b'"sale_price":null' in text
    for f in glob.glob(f"{root}/parquet/dataset=*/*.parquet"):
        meta = pq.ParquetFile(f).metadata
        codecs = {meta.row_group(g).column(c).compression
                  for g in range(meta.num_row_groups) for c in range(meta.num_columns)}
        assert codecs == {"SNAPPY"}


def test_landing_writes_snappy_and_a_copy(spark, sf001):
    audit = E.parquet_footer_audit(spark, sf001).collect()
    assert {r["codec"] for r in audit} == {"SNAPPY"}
    per = {}
    for r in audit:
        key = (r["dataset"], r["minute_path"])
        per[key] = per.get(key, 0) + r["num_rows"]
    lake = E.lake_partition_inventory(spark, sf001).collect()
    want = {(r["dataset"], "/".join([r["year"], r["month"], r["day"], r["hour"], r["minute"]])):
            r["rows"] for r in lake}
    assert per == want
