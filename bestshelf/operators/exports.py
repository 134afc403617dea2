"""Export lines (earlier crawls' CSV files, one row per data line) and landing.

An export file is identified by its path
``<root>/<crawler>/<yyyyMMdd-HHmm>/<stem>.csv``: the folder is the export
minute and the stem is the dataset name.  A file delivered twice appears as
identical rows and counts once.

Landing puts each file into the Parquet lake under its dataset and minute.
When several files share a dataset and minute, the one written last
(latest modification time, ties broken by the greatest path) is the one the
lake keeps -- the others were overwritten.

The winner is chosen on a per-file table (an aggregate with map-side
combine, so a very large file never lands in one task), and the lines are
then semi-joined to the winners; AQE turns that join into a broadcast when
the winner table is small and splits a skewed file when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bestshelf.functions.text import (file_name, file_stem, null_if_missing, whole_number)

LISTING_TEXT = ("rank", "name", "original_price", "sale_price")
PARTITION_COLUMNS = ("year", "month", "day", "hour", "minute")
LAKE_COLUMNS = ("dataset", *PARTITION_COLUMNS, "line_no", "row_index", "rank", "name",
                "original_price", "sale_price")


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per (file_path, line_no): redelivered copies are identical.

    Lines are sorted to find copies.  Paths begin alike, so a hash goes first: most
    comparisons then end at one number.
    """
    key = ["file_path", "line_no"]
    return rows.withColumn("__line", F.xxhash64(*key)).dropDuplicates(["__line", *key]).drop("__line")


def folder_minute(path) -> F.Column:
    """The export minute encoded by the file's folder, as a UTC timestamp."""
    p = F.col(path) if isinstance(path, str) else path
    folder = F.regexp_extract(p, r"(?s)([0-9]{8}-[0-9]{4})/[^/]*$", 1)
    return F.try_to_timestamp(F.nullif(folder, F.lit("")), F.lit("yyyyMMdd-HHmm"))


def crawler_of(path) -> F.Column:
    """Second '/'-separated segment of the path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), 2)


def with_file_columns(rows: DataFrame) -> DataFrame:
    """Add dataset (file stem) and export_minute from the path."""
    return rows.withColumns({
        "dataset": file_stem(file_name("file_path")),
        "export_minute": folder_minute("file_path"),
    })


def csv_records(rows: DataFrame) -> DataFrame:
    """Export lines as listing records: missing tokens become null.

    Columns: file_path, dataset, export_minute, line_no, row_index, rank,
    name, original_price, sale_price.  Every file is kept, landed or not.
    """
    lines = with_file_columns(distinct_lines(rows))
    return lines.select(
        "file_path", "dataset", "export_minute", "line_no",
        F.expr("try_cast(index_text AS BIGINT)").alias("row_index"),
        *[null_if_missing(c).alias(c) for c in LISTING_TEXT])


def winning_files(rows: DataFrame, minute: str = "export_minute") -> DataFrame:
    """Per (dataset, minute) the file the lake keeps: latest write, then greatest path.

    ``minute`` is ``export_minute`` (the folder minute) or ``run_minute``
    (the write time truncated to the minute).  Columns: dataset, the
    minute, file_path, file_modified_at.
    """
    files = (rows.groupBy("file_path")
             .agg(F.max("file_modified_at").alias("file_modified_at")))
    files = with_file_columns(files).withColumn(
        "run_minute", F.date_trunc("minute", "file_modified_at"))
    best = (files.groupBy("dataset", minute)
            .agg(F.max(F.struct("file_modified_at", "file_path")).alias("w")))
    return best.select("dataset", minute, F.col("w.file_path").alias("file_path"),
                       F.col("w.file_modified_at").alias("file_modified_at"))


def minute_parts(ts) -> list:
    """Zero-padded year, month, day, hour, minute text of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return [F.date_format(t, fmt).alias(name) for fmt, name in
            (("yyyy", "year"), ("MM", "month"), ("dd", "day"), ("HH", "hour"), ("mm", "minute"))]


def landed_values() -> list:
    """row_index, rank (integer or null) and the text fields with tokens as null."""
    return [F.expr("try_cast(index_text AS BIGINT)").alias("row_index"),
            whole_number("rank").alias("rank"),
            *[null_if_missing(c).alias(c) for c in ("name", "original_price", "sale_price")]]


def lake_rows(lines: DataFrame, minute_col: str = "export_minute") -> DataFrame:
    """Listing lines in the lake's shape (rank as an integer, tokens as null)."""
    return lines.select("dataset", *minute_parts(minute_col), "line_no", *landed_values())


def landed_lines(rows: DataFrame) -> DataFrame:
    """The distinct lines of the winning files, with dataset and export_minute.

    Both are taken from the path once for each file, not for each line.
    """
    winners = winning_files(rows).select("file_path", "dataset", "export_minute")
    return distinct_lines(rows).join(winners, "file_path")


def run_minute_lines(rows: DataFrame) -> DataFrame:
    """Lines of the file landing last per (stem, minute of its write time).

    Adds ``run_minute``: the file's modification time truncated to the minute.
    """
    winners = winning_files(rows, "run_minute").select("file_path", "dataset", "run_minute")
    return distinct_lines(rows).join(winners, "file_path")


def landed_rows(rows: DataFrame) -> DataFrame:
    """What the lake holds after landing every export file (lake columns)."""
    return lake_rows(landed_lines(rows))
