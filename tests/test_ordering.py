"""Skew-safe positions and predecessors against plain windows, with one hot group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from bestshelf.operators.ordering import order_keys, position_within, previous_within


def _rows():
    rng = random.Random(5)
    rows = [("hot", i, rng.randint(0, 50)) for i in range(3000)]
    rows += [(f"g{k}", i, rng.randint(0, 50)) for k in range(20) for i in range(rng.randint(1, 30))]
    rows += [(None, i, 1) for i in range(5)]
    return rows


def test_position_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "g string, t long, score long")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        order = order_keys(("score", "desc"), "t")
        got = {(r.g, r.t): r.position for r in position_within(df, ["g"], order).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    w = Window.partitionBy("g").orderBy(F.desc("score"), F.asc("t"))
    want = {(r.g, r.t): r.p for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert got == want


def test_previous_matches_lag(spark):
    df = spark.createDataFrame(_rows(), "g string, t long, score long")
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    try:
        got = {(r.g, r.t): r.prev for r in previous_within(df, ["g"], "t", "prev").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    w = Window.partitionBy("g").orderBy("t")
    want = {(r.g, r.t): r.p for r in df.withColumn("p", F.lag("t").over(w)).collect()}
    assert got == want
