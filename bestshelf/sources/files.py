"""Readers for export files on disk: a folder of CSV files, HTML page files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestshelf.functions.text import MISSING_TOKENS, file_name, file_stem, null_if_missing
from bestshelf.sources.csv_files import csv_layouts, read_texts

_FILE_COLUMNS = ("file_path", "file_name", "dataset", "line_no")


def read_csv_dir(spark: SparkSession, folder: str, tokens=MISSING_TOKENS) -> DataFrame:
    """Every ``*.csv`` directly in ``folder`` as rows of text, bound by header name.

    Columns: file_path, file_name, dataset (the file stem), line_no (1-based
    data line), then one string column per distinct header name across the
    files; a name a file lacks is null there.  Values equal to a missing
    token become null.  Names that differ only in case are one column.  A blank
    first header (the unnamed index column of an export) is ``row_index``; a
    column named like one of the file's own four gets '.1' added.
    """
    spelling = {}
    found = spark.createDataFrame([], ", ".join(
        f"{c} {'long' if c == 'line_no' else 'string'}" for c in _FILE_COLUMNS))
    for names, paths in sorted(csv_layouts(spark, folder).items()):
        renamed = ["row_index" if name == "Unnamed: 0" else name for name in names]
        renamed = [name + ".1" if name.lower() in _FILE_COLUMNS else name for name in renamed]
        # A file is read whole by one task, so its row ids follow its lines.
        cells = read_texts(spark, len(names), paths).withColumn("id", F.monotonically_increasing_id())
        first = cells.groupBy("file_path").agg(F.min("id").alias("first"))
        rows = cells.join(first, "file_path").select(
            "file_path", file_name("file_path").alias("file_name"),
            file_stem(file_name("file_path")).alias("dataset"),
            (F.col("id") - F.col("first") + 1).alias("line_no"),
            *[null_if_missing(f"c{i}", tokens).alias(spelling.setdefault(name.lower(), name))
              for i, name in enumerate(renamed)])
        found = found.unionByName(rows, allowMissingColumns=True)
    return found


def read_html_files(spark: SparkSession, folder: str, pattern: str = "*.html") -> DataFrame:
    """Captured pages stored as files: one row per file (url = file path, whole text)."""
    pages = (spark.read.option("wholetext", "true").option("pathGlobFilter", pattern)
             .text(folder))
    return pages.select(F.col("_metadata.file_path").alias("url"),
                        F.col("_metadata.file_modification_time").alias("captured_at"),
                        F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
                        F.col("value").alias("html"))
