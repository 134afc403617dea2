"""Migrating, compacting and mending lakes keeps every row.

All listings are made up for the test.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bestshelf.operators import lake
from bestshelf.plans import exports
from compare import assert_same_rows, duck


def _files(root):
    return {p: os.stat(p).st_mtime_ns for folder, _, names in os.walk(root) for name in names
            if name.endswith(".parquet") for p in [os.path.join(folder, name)]}


def _bare(root, place, **columns):
    path = root / f"{place}.snappy.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pd.DataFrame(columns).to_parquet(path, index=False)


@pytest.fixture
def minute_lake(spark, tmp_path):
    rows = [(d, "2024", month, day, "10", minute, n, n, n, "same", "1", None)
            for d in ("a.b", "c d") for month, day in (("03", "01"), ("03", "31"), ("04", "01"))
            for minute in ("00", "59") for n in range(3)]
    schema = ", ".join(f"{c} {lake.LAKE_SCHEMA[c].dataType.simpleString()}" for c in lake.EXPORT_LAKE_COLUMNS)
    lake.write_lake(spark.createDataFrame(rows, schema), f"{tmp_path}/lake", new=True)
    return f"{tmp_path}/lake"


def test_lake_files_come_without_checksum_files(minute_lake):
    names = [name for _, _, names in os.walk(minute_lake) for name in names]
    assert sum(name.endswith(".parquet") for name in names) == 12
    assert not [name for name in names if name.endswith(".crc")]


def test_thinned_lake_of_the_exports(spark, sf001):
    assert_same_rows(exports.thin_old_snapshots(spark, sf001), duck(sf001), exports.THIN_OLD_SNAPSHOTS_SQL)


def _last_job(spark):
    spark.range(1).count()
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))


def test_a_lake_of_many_minutes_is_listed_without_a_job_for_each_hour(spark, minute_lake, tmp_path):
    (first, *_) = sorted(_files(minute_lake))
    for hour in range(34):
        for minute in range(34):
            folder = (f"{tmp_path}/many/year=2024/month=03/day={1 + hour // 24:02}/hour={hour % 24:02}"
                      f"/minute={minute:02}/dataset=d")
            os.makedirs(folder)
            os.link(first, f"{folder}/part-0.parquet")
    before = _last_job(spark)
    lake.read_lake(spark, f"{tmp_path}/many")
    assert _last_job(spark) - before < 10


def test_a_bare_lake_of_many_minutes_is_listed_without_a_job_for_each_hour(spark, minute_lake, tmp_path):
    (first, *_) = sorted(_files(minute_lake))
    for hour in range(34):
        for minute in range(34):
            folder = f"{tmp_path}/bare/2024/03/{1 + hour // 24:02}/{hour % 24:02}/{minute:02}"
            os.makedirs(folder)
            os.link(first, f"{folder}/d.snappy.parquet")
    before = _last_job(spark)
    files = lake.footer_audit(spark, f"{tmp_path}/bare")
    assert _last_job(spark) - before < 10
    assert files.select("minute_path").distinct().count() == 34 * 34


def test_names_of_datasets_survive_the_lake(spark, tmp_path):
    names = ("a+b %41=c", "한 글:x", None)
    rows = [(name, "2024", "03", "01", "10", minute, 1, 0, 1, "x", "1", None)
            for name in names for minute in ("00", "01")]
    schema = ", ".join(f"{c} {lake.LAKE_SCHEMA[c].dataType.simpleString()}" for c in lake.EXPORT_LAKE_COLUMNS)
    root = f"{tmp_path}/a lake+%41"
    lake.write_lake(spark.createDataFrame(rows, schema), root, new=True)
    assert sorted(map(tuple, lake.read_lake(spark, root).collect()), key=repr) == sorted(rows, key=repr)
    one = lake.read_lake(spark, root, dataset=names[0], day="2024-03-01")
    assert [row.dataset for row in one.collect()] == [names[0]] * 2
    assert sorted(map(str, (row.dataset for row in lake.footer_audit(spark, root).collect()))) == sorted(
        map(str, names * 2))


def test_partitions_are_replaced_whole_whatever_files_they_hold(spark, minute_lake, monkeypatch):
    rows = lake.read_lake(spark, minute_lake)
    one = rows.where("dataset = 'a.b' AND month = '03' AND day = '01' AND minute = '00'").checkpoint()
    kept = {p: t for p, t in _files(minute_lake).items() if "/day=01/hour=10/minute=00/dataset=a.b/" not in p}
    (one.withColumn("name", F.lit("left by another writer")).write.mode("append")
     .partitionBy(*lake.LAKE_PARTITIONS).parquet(minute_lake))
    lake.write_lake(one, minute_lake)
    landed = lake.read_lake(spark, minute_lake)
    assert landed.count() == landed.where("name = 'same'").count() == 36
    monkeypatch.setattr(lake, "ROWS_PER_FILE", 2)
    numbers = one.withColumn("line_no", F.explode(F.array(*map(F.lit, (-1, 0, 1, 2, 5, None))))).checkpoint()
    for _ in range(2):
        lake.write_lake(numbers, minute_lake)
        assert lake.read_lake(spark, minute_lake).count() == 33 + 18
    lake.write_lake(one, minute_lake)
    assert lake.read_lake(spark, minute_lake).count() == 36
    assert {p: t for p, t in _files(minute_lake).items() if p in kept} == kept


def test_writing_a_lake_on_a_local_disk_starts_no_process_for_each_file(spark, tmp_path, monkeypatch):
    rows = [("d", "2024", "03", "01", "10", f"{m:02}", 1, 0, 1, "x", "1", None) for m in range(60)]
    schema = ", ".join(f"{c} {lake.LAKE_SCHEMA[c].dataType.simpleString()}" for c in lake.EXPORT_LAKE_COLUMNS)
    monkeypatch.setattr(lake, "_write_partitions", None)  # Spark's writer would start them
    for new in (True, False):
        lake.write_lake(spark.createDataFrame(rows, schema), f"{tmp_path}/lake", new=new)
        assert lake.read_lake(spark, f"{tmp_path}/lake").count() == len(_files(f"{tmp_path}/lake")) == 60
    with pytest.raises(FileExistsError):
        lake.write_lake(spark.createDataFrame(rows, schema), f"{tmp_path}/lake", new=True)
